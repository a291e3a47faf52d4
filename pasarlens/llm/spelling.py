"""Spelling variants: words one letter apart, found by walking a trie of all words.

The trie is a table of edges (node, letter, child). A walk through it is a row
(word, position, node, edits), and one join with the edge table moves all walks
one letter on. A walk follows its own word until it takes an edge of another
letter, which is its one edit: a replaced or an inserted letter. (A deletion is
an insertion seen from the shorter word.) From there on every letter must match,
and a walk that reaches the end of a word has found a neighbour.

Near the root nearly every edge exists, so walks that turn off there would be
very many. But one edit leaves the first or the second half of a word as it is.
A trie of the words and another of the reversed words therefore each need only
walks that turn off in the second half.

Nodes are 64-bit hashes of the letters before them. Should two share a hash,
walks can only go too far, and the last join with the word table drops them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.session import settle

LETTERS = "a-zA-ZÀ-ÿ"
# Walks with more letters to go than this are looked up in the word table at once,
# so that very long runs of letters don't need a join for each of their letters.
LEVELS = 32
COUNTS_HELD = 200_000
_FACTOR = 0x9E3779B97F4A7C15  # an odd 64-bit number; letters are weighted by its powers


def count_words(docs: DataFrame, min_length: int, thin: int | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(word, n) for all runs of letters with at least ``min_length`` of them, A-Z lower-cased.

    With ``thin``, a run whose checksum with its document's id is divisible by it
    loses one letter first: a repeatable share of misspelt words.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def misspell(word: str, start: int) -> str:
        check = zlib.crc32(word.encode(), start)
        at = check % len(word)
        return word if check % thin else word[:at] + word[at + 1:]

    def rows(counts: Counter) -> pa.RecordBatch:
        kept = {w: n for w, n in counts.items() if len(w) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                found = Counter(runs.findall((text.as_py() or b"").lower().decode()))
                if thin:
                    start = zlib.crc32(f"{doc.as_py() or ''}:".encode())
                    for word, n in found.items():
                        counts[misspell(word, start)] += n
                else:
                    counts.update(found)
                if len(counts) > COUNTS_HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    texts = docs.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(words: list[str], reverse: bool) -> dict[str, np.ndarray]:
    """One row for each letter in the second half of each word, and one for its end."""
    letters = np.frombuffer("".join(w[::-1] if reverse else w for w in words).encode("utf-32-le"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(length) - length
    weights = np.full(int(length.max(initial=0)) + 1, _FACTOR, np.uint64)
    weights[0] = 3 if reverse else 1
    weights = np.cumprod(weights, dtype=np.uint64)
    index = np.arange(len(letters)) - np.repeat(first, length)
    sums = np.r_[np.uint64(0), np.cumsum(letters.astype(np.uint64) * weights[index], dtype=np.uint64)]

    start = (length - 1) // 2  # words shorter by one letter turn off here already
    count = length - start + 1
    word = np.repeat(np.arange(len(words)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + start[word]
    here, end = first[word] + at, first[word] + length[word]
    padded = np.r_[letters, np.uint32(0), np.uint32(0)].astype(np.int32)
    return {"of": word, "at": at, "left": length[word] - at,
            "node": (sums[here] - sums[first[word]]).view(np.int64),
            "letter": np.where(here < end, padded[here], 0),
            "child": (sums[np.minimum(here + 1, end)] - sums[first[word]]).view(np.int64),
            "next": np.where(here + 1 < end, padded[np.minimum(here + 1, len(letters))], 0)}


def trie_steps(words: DataFrame) -> DataFrame:
    """The steps of every word through the trie and, backwards, through the reversed one.

    Each row names its word, but for runs of over 64 letters only by a hash, as
    such a row is made for every letter.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, hashes = batch.column(0), batch.column(1)
            short = pa.array([w if len(w) <= 64 else None for w in words.to_pylist()], pa.string())
            for reverse in (False, True):
                s = _steps(words.to_pylist(), reverse)
                of = pa.array(s["of"])
                yield pa.RecordBatch.from_arrays(
                    [short.take(of), hashes.take(of), pa.array(np.full(len(of), reverse)),
                     *[pa.array(s[c].astype(np.int32)) for c in ("at", "left", "letter", "next")],
                     pa.array(s["node"]), pa.array(s["child"])],
                    names=["word", "hash", "backwards", "at", "left", "letter", "next", "node", "child"])

    return words.select("word", F.xxhash64("word")).mapInArrow(
        explode, "word string, hash long, backwards boolean, at int, left int, letter int, next int, "
                 "node long, child long")


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (value % 64).cast("int"))


def _may_go_on(left: Column, letter: Column) -> Column:
    """Whether below an edge some word ends after ``left`` letters, and one goes on with ``letter``."""
    return ((F.col("lengths").bitwiseAND(_bit(left)) != 0) & (F.col("followers").bitwiseAND(_bit(letter)) != 0))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of ``words`` that one inserted, deleted or replaced letter separates."""
    steps = settle(trie_steps(words), "spelling")
    edges = settle(steps.where("left > 0").groupBy(F.col("node").alias("from"), F.col("letter").alias("by")).agg(
        F.min("child").alias("to"), F.bit_or(_bit(F.col("left") - 1)).alias("lengths"),
        F.bit_or(_bit(F.col("next"))).alias("followers")), "spelling")

    # The edit: an edge with another letter than the word's own.
    walks = steps.where("left <= (at + left + 1) div 2").join(edges, F.col("node") == F.col("from"))
    inserted = (F.col("by") != F.col("letter")) & _may_go_on(F.col("left"), F.col("letter"))
    replaced = ((F.col("letter") > 0) & (F.col("by") > F.col("letter"))
                & _may_go_on(F.col("left") - 1, F.col("next")))
    edits = F.filter(F.array(F.when(inserted, F.lit(0)), F.when(replaced, F.lit(1))), lambda e: e.isNotNull())
    walks = walks.where(inserted | replaced).select(
        "word", "hash", "backwards", "at", "by", F.col("to").alias("node"), F.explode(edits).alias("skipped"))
    long_words = words.where(F.length("word") > 64).select(F.col("word").alias("long_word"),
                                                           F.xxhash64("word").alias("long_hash"))
    walks = walks.join(long_words, F.col("word").isNull() & (F.col("hash") == F.col("long_hash")), "left")
    own = F.coalesce("word", "long_word")
    own = F.when(F.col("backwards"), F.reverse(own)).otherwise(own)
    changed = F.concat(F.substring(own, F.lit(1), F.col("at")), F.chr("by"),
                       F.substring(own, F.col("at") + F.col("skipped") + 1, F.length(own)))
    walks = settle(walks.select(own.alias("word"), changed.alias("near"), "backwards",
                                (F.col("at") + 1).alias("at"), "node"), "spelling")

    left = F.length("near") - F.col("at")
    ended = (left == 0) | (left > LEVELS)
    found = walks.where(ended)
    while not (walks := walks.where(~ended)).isEmpty():
        letter = lambda ahead: F.ascii(F.substring("near", F.col("at") + 1 + ahead, F.lit(1)))
        on_path = (F.col("node") == F.col("from")) & (letter(0) == F.col("by"))
        walks = settle(walks.join(edges, on_path).where(_may_go_on(left - 1, letter(1))).select(
            "word", "near", "backwards", (F.col("at") + 1).alias("at"), F.col("to").alias("node")), "spelling")
        found = found.union(walks.where(left == 0))
    ahead = lambda c: F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    pairs = found.select(ahead("word"), ahead("near")).distinct()
    known = pairs.join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")
    return known.union(known.select("near", "word"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): the last word on the way from each ``word`` over ``form`` to ``form``.

    Each pass doubles the steps taken. The forms must not lead back to a word.
    """
    reached = settle(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = settle(reached.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "spelling")


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of distinct words with counts n.

    ``form`` is the most frequent neighbour (of equals the first in code-point
    order), if it is at least ``ratio`` times as frequent as the word, and
    ``root`` the end of the chain of forms. Words without a form are their own
    root. An empty table gives an empty result.
    """
    words = settle(words.select("word", "n"), "spelling")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    forms = settle(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")),
        "spelling")
    roots = follow(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                    thin: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spelling variants among the frequent words of ``docs`` (see ``spelling_forms``).

    Null and empty texts have no words, a null id counts as an empty one, repeated
    rows count again, and other columns of ``docs`` play no part.
    """
    words = count_words(docs, min_length, thin, id_col, text_col).where(F.col("n") >= min_count)
    return spelling_forms(words, ratio)
