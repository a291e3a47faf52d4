"""Removal of long passages that an earlier document already holds.

Windows grow level by level, and only those repeated at one length go on to the
next. Windows of half the length come first: of all short windows inside a full one,
the one with the smallest hash stands for it, so equal full windows are always
represented by equal short ones, and few need to be kept. Only where a short
window occurs in two documents is it extended to twice its length: the stretch of
full windows it stands for is compared as a whole. Only where a short window has several such
stretches around it are the full windows compared one by one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from pasarlens.llm.common import SPACED_WORD, Memo, attach, word_count
from pasarlens.llm.decontamination import merge_spans
from pasarlens.session import settle

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(SPACED_WORD.encode())


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from the hashes of each."""
    x = (left * _MIX) ^ (right + (left >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, built from runs of half the length."""
    n = len(words) - length + 1
    run, size, done, out = words, 1, 0, None
    while True:
        if length & size:
            part = run[done:done + n]
            out = part if out is None else _join(out, part)
            done += size
        if done == length:
            return out
        run = _join(run[:-size], run[size:])
        size *= 2


def _word_hashes(seed: int) -> Memo:
    return Memo(lambda word: xxhash.xxh3_64_intdigest(word, seed))


def _hashed(words: list[bytes], memo: Memo) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of every ``length`` neighbouring values."""
    low, size = values, 1
    while 2 * size <= length:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    n = len(values) - length + 1
    return np.minimum(low[:n], low[length - size:length - size + n])


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, stretch, first, last) for each short window that stands for full ones.

    Full windows that start from ``first`` to ``last`` contain the short window
    whose hash is ``anchor``; ``stretch`` is the hash of all their words. A stretch
    is at most two full windows long, so that its first and last one cover it.
    """
    short = max(1, window // 2)
    full = window_hashes(words, window)
    chosen = sliding_minimum(window_hashes(words, short), window - short + 1)
    place = np.arange(len(chosen))
    start = np.r_[True, chosen[1:] != chosen[:-1]]
    since = place - np.maximum.accumulate(np.where(start, place, 0))
    first = np.flatnonzero(since % window == 0)
    last = np.r_[first[1:], len(chosen)] - 1
    return chosen[first], _join(full[first], full[last] + (last - first).astype(np.uint64)), first, last


def _anchor_column(text: Column, window: int) -> Column:
    kind = pa.struct([("anchor", pa.int64()), ("stretch", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    memo = _word_hashes(0)

    @F.arrow_udf("array<struct<anchor: long, stretch: long, first: int, last: int>>")
    def compute(texts: pa.Array) -> pa.Array:
        parts, ends = [[np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)]], [0]
        for text in texts:
            words = (text.as_py() or b"").split()
            if len(words) >= window:
                parts.append(anchors(_hashed(words, memo), window))
            ends.append(ends[-1] + (len(parts[-1][0]) if len(words) >= window else 0))
        anchor, stretch, first, last = (np.concatenate(x) for x in zip(*parts))
        rows = pa.StructArray.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
             pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], fields=list(kind))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return compute(text.cast("binary"))


def _window_column(text: Column, ranges: Column, window: int) -> Column:
    """Start and two independent hashes of each full window that starts in the ranges."""
    memos = _word_hashes(1), _word_hashes(2)

    @F.arrow_udf("array<struct<start: int, h1: long, h2: long>>")
    def compute(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts, wanted):
            words = text.as_py().split()
            rows = []
            for first, last in merge_spans([(p["first"], p["last"] + 1) for p in parts.as_py()]):
                run = words[first:last + window - 1]
                one, two = (window_hashes(_hashed(run, m), window).view(np.int64).tolist() for m in memos)
                rows += [{"start": s, "h1": a, "h2": b} for s, a, b in zip(range(first, last), one, two)]
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("h1", pa.int64()), ("h2", pa.int64())])))

    return compute(text.cast("binary"), ranges)


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in the spans and the white space after each of them."""
    places = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, stop in merge_spans(spans):
        kept.append(text[at:places[start]])
        at = places[stop]
    return b"".join(kept) + text[at:]


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([None if s.as_py() is None else
                     cut_words(t.as_py(), [(x["start"], x["stop"]) for x in s.as_py()]).decode("utf-8", "replace")
                     for t, s in zip(texts, spans)], pa.string())


def repeated_spans(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, key, spans): the word spans of each document that a smaller id holds too.

    ``key`` tells rows with the same id but different texts apart.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.hash(text_col).alias("key"), F.col(text_col).alias("text"))
    rows = F.count(F.lit(1)).alias("n")
    first, last = F.min("doc").alias("low"), F.max("doc").alias("high")
    short = settle(texts.select("doc", "key", F.inline(_anchor_column(F.col("text"), window))))
    shared = settle(short.groupBy("anchor").agg(first, last, rows).where("low < high").select("anchor", "n"))
    level = settle(attach(short, shared, ["anchor"], "n").drop("n"))

    owners = settle(level.groupBy("anchor", "stretch").agg(F.min("doc").alias("owner"), rows))
    varied = settle(owners.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).where("stretches > 1"))
    several = settle(attach(owners, varied, ["anchor"], "stretches").drop("stretches"))
    covered = attach(level, owners, ["anchor", "stretch"], "n").where("doc > owner").select(
        "doc", "key", F.col("first").alias("start"), (F.col("last") + window).alias("stop"))
    single = (attach(level, several, ["anchor", "stretch"], "n").where("doc = owner")
              .groupBy("doc", "key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))

    full = settle(texts.join(single, ["doc", "key"])
                  .select("doc", "key", F.inline(_window_column(F.col("text"), F.col("ranges"), window))))
    holders = settle(full.groupBy("h1", "h2").agg(first, last, rows).where("low < high").select("h1", "h2", "low", "n"))
    edges = attach(full, holders, ["h1", "h2"], "n").where("doc > low").select(
        "doc", "key", "start", (F.col("start") + window).alias("stop"))
    return (covered.union(edges).groupBy("doc", "key")
            .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, n_removed and the text without repeated passages.

    A word goes when a run of ``window`` words around it also occurs in a document
    with a smaller id. All runs are judged on the texts as they come in, so the
    first document keeps its copy. What is left keeps its white space. Null texts
    stay null with no words. Rows without an id are left as they are and count as
    no one's earlier copy. Columns named n_words or n_removed are replaced.
    """
    spans = settle(repeated_spans(docs, window, id_col, text_col)).select(
        F.col("doc").alias("_cut_doc"), F.col("key").alias("_cut_key"), F.col("spans").alias("_cut_spans"))
    found = docs.join(spans, (docs[id_col] == spans["_cut_doc"]) & (F.hash(docs[text_col]) == spans["_cut_key"]), "left")
    touched = F.when(F.col("_cut_spans").isNotNull(), F.col(text_col)).cast("binary")
    return (found.withColumn("_cut_text", _cut(touched, F.col("_cut_spans")))
            .withColumn("n_words", word_count(F.col(text_col)))
            .withColumn(text_col, F.coalesce("_cut_text", text_col))
            .withColumn("n_removed", F.col("n_words") - word_count(F.col(text_col)))
            .drop("_cut_doc", "_cut_key", "_cut_spans", "_cut_text"))
