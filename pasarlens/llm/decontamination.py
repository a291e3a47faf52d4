"""Benchmark passages inside documents, by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words. A window is only
looked for where its rarest shingle occurs: since all of a window has to be
there, that one shingle is its whole necessary prefix. The shingle's place in
the window fixes where the window would start, which rules out starts before the
document's first word or too close to its end, and the words from there on are
compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_KEPT = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
# Letters A-Z become a-z; other ASCII characters except digits end a word.
_LETTERS = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

HITS = "struct<n_words: long, hit: array<struct<start: int, stop: int>>, items: array<string>>"


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of digits, letters a-z and characters beyond ASCII."""
    return text.translate(_LETTERS).split() if text else []


def shingles(words: list[bytes], size: int) -> list:
    """Runs of ``size`` words: the words themselves for 1, else tuples."""
    return words if size == 1 else list(zip(*(words[i:] for i in range(size))))


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """(item, window) with the words of each window joined by spaces.

    An item of fewer words than ``window`` is one window; an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                words = plain_words(text.as_py())
                spans = [b" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))]
                if words:
                    yield pa.RecordBatch.from_pydict({"item": pa.array([item.as_py()] * len(spans), pa.string()),
                                                      "window": pa.array(spans, pa.binary())})

    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(cut, "item string, window binary").distinct()


def _shingle_counts(texts: DataFrame, wanted, size: int) -> dict:
    """How often each shingle of the broadcast set ``wanted`` occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = plain_words(text.as_py())
                for n, among in wanted.value.items():
                    found.update(filter(among.__contains__, shingles(words, n)))
        if found:
            keys = [k if isinstance(k, bytes) else b" ".join(k) for k in found]
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(keys, pa.binary()),
                                              "n": pa.array(list(found.values()), pa.int64())})

    counted = texts.mapInArrow(count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {bytes(r["shingle"]): r["n"] for r in counted.toLocalIterator()}


def _prefix_index(rows: list, counts: dict, shingle: int) -> dict:
    """By shingle size and rarest shingle: (place in the window, words, items) of each window."""
    holders = defaultdict(list)
    for row in rows:
        holders[bytes(row["window"])].append(row["item"])
    index: dict = defaultdict(lambda: defaultdict(list))
    for window, items in holders.items():
        words = window.split(b" ")
        size = min(shingle, len(words))
        runs = shingles(words, size)
        rarity = [(counts.get(r if size == 1 else b" ".join(r), 0), i) for i, r in enumerate(runs)]
        if min(rarity)[0]:
            place = min(rarity)[1]
            index[size][runs[place]].append((place, words, items))
    return {size: dict(part) for size, part in index.items()}


def find_windows(words: list[bytes], index: dict) -> Iterator[tuple[int, int, list]]:
    """(start, stop, items) of every occurrence of an indexed window."""
    for size, part in index.items():
        runs = shingles(words, size)
        if part.keys().isdisjoint(runs):
            continue
        for at, run in enumerate(runs):
            for place, window, items in part.get(run, ()):
                start, stop = at - place, at - place + len(window)
                if start >= 0 and stop <= len(words) and words[start:stop] == window:
                    yield start, stop, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as disjoint spans in order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 2, part_bytes: int = 64 << 20,
                   text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``hits``: the number of words, the word spans that benchmark windows cover, and their items.

    The benchmark is sent to the executors in parts of about ``part_bytes``, so its
    size is free: each further part is one more look at every document. Shingle
    counts for the rarity order come from all documents. Null and empty texts
    have no words. Items without an id mark words but are not listed. A column
    named ``hits`` is replaced.
    """
    spark = docs.sparkSession
    windows = item_windows(items, window, item_id, item_text).persist()
    total = windows.agg(F.sum(F.length("window"))).first()[0] or 0
    parts = total // part_bytes + 1
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    hits = F.lit(None).cast(HITS)
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part).collect()
        wanted: dict = defaultdict(set)
        for row in rows:
            words = bytes(row["window"]).split(b" ")
            size = min(shingle, len(words))
            wanted[size].update(shingles(words, size))
        counts = _shingle_counts(texts, spark.sparkContext.broadcast(dict(wanted)), shingle) if rows else {}
        index = spark.sparkContext.broadcast(_prefix_index(rows, counts, shingle))
        hits = _matcher(index)(F.col(text_col).cast("binary"), hits)
    windows.unpersist()
    return docs.withColumn("hits", hits)


def _matcher(index):
    @F.arrow_udf(HITS)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for text, before in zip(texts, earlier):
            words = plain_words(text.as_py())
            found = list(find_windows(words, index.value))
            before = before.as_py() or {"hit": [], "items": []}
            spans = merge_spans([(s["start"], s["stop"]) for s in before["hit"]] + [f[:2] for f in found])
            names = {i for f in found for i in f[2] if i is not None}.union(before["items"])
            out.append({"n_words": len(words), "hit": [{"start": a, "stop": b} for a, b in spans],
                        "items": sorted(names)})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("hit", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
            ("items", pa.list_(pa.string()))]))

    return match


def contamination(docs: DataFrame, items: DataFrame, share: int = 20, **options) -> DataFrame:
    """``docs`` with n_words, n_hit, items and contaminated.

    A document is contaminated when benchmark windows cover at least one in
    ``share`` of its words. Columns that have these names are replaced; the other
    rules are those of ``benchmark_hits``.
    """
    covered = F.aggregate("hits.hit", F.lit(0).cast("long"), lambda n, s: n + (s["stop"] - s["start"]))
    return (benchmark_hits(docs, items, **options)
            .withColumns({"n_words": F.col("hits.n_words"), "n_hit": covered, "items": F.col("hits.items")})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))
            .drop("hits"))
