"""Near-duplicate documents by SimHash fingerprints within a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from pasarlens.llm import vantage
from pasarlens.llm.components import connected_components
from pasarlens.session import settle

HASH_SEED = 42


def simhash(text: bytes | None, shingle: int) -> int:
    """Majority bits of the shingle hashes, as a signed 64-bit number; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), HASH_SEED) for run in runs], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column over shingles of lower-cased (A-Z) words."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return compute(text.cast("binary"))


def shard_tree(prints: DataFrame, max_distance: int, shard_size: int = 1 << 19, per_shard: int = 64) -> list[tuple]:
    """A vantage-point tree that deals distinct fingerprints into shards of about ``shard_size``.

    Fingerprints near a border go to both sides, so fewer and larger shards mean
    fewer copies; small tables are still dealt into a few. The tree is built on a
    sample of ``per_shard`` fingerprints for each shard, but 16,384 at least, which
    only decides how even the shards are.
    """
    total = prints.count()
    size = min(shard_size, max(1 << 13, total // 4))
    if total <= size:
        return []
    rows = prints.orderBy(F.xxhash64("fingerprint")).limit(max(1 << 14, per_shard * total // size)).collect()
    sample = np.array([r[0] for r in rows], np.int64).view(np.uint64)
    return vantage.build(sample, len(sample) * size // total, max_distance)


def fingerprint_components(prints: DataFrame, max_distance: int = 2, **sharding) -> DataFrame:
    """(fingerprint, root) for the fingerprints that have another within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints. They are dealt into shards
    (``shard_tree``) so that any two close ones meet in one. Each shard then finds
    its close pairs exactly with a tree of its own, and a shard's links span its
    groups instead of listing every pair.
    """
    tree = shard_tree(prints, max_distance, **sharding)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, part in vantage.route(tree, points, max_distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), leaf, np.int32)), pa.array(part.view(np.int64))],
                    names=["shard", "fingerprint"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        low, high = vantage.spanning_links(shard["fingerprint"].to_numpy().view(np.uint64), max_distance)
        return pd.DataFrame({"a": low.view(np.int64), "b": high.view(np.int64)})

    shards = prints.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long")
    links = shards.groupBy("shard").applyInPandas(link, "a long, b long")
    return connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))


def named_components(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, root, component_id) for the fingerprints of (doc_id, fingerprint)."""
    classes = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = fingerprint_components(classes.select("fingerprint"), max_distance)
    rooted = classes.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = settle(rooted)
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(firsts, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest id reachable through links, the
    document's own included. Equal texts share a fingerprint and are compared
    once. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows without an id get a component but never name one, unless their
    whole component has no id: then it is null. Repeated rows and extra columns
    change nothing.
    """
    prints = settle(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    named = named_components(prints, max_distance)
    return prints.join(named, "fingerprint").select(F.col("doc_id").alias(id_col), "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every near-duplicate component.

    It has the component's smallest id, or none where no row has one. Of several
    texts with that id the one with the smallest digest stays, and of rows that
    repeat both id and text any one.
    """
    digest = F.coalesce(F.md5(F.col(text_col).cast("binary")), F.lit(""))
    prints = settle(docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    texts = settle(prints.join(named_components(prints, max_distance), "fingerprint")
                   .groupBy("root", "component_id", "doc_id", "digest").agg(F.count(F.lit(1)).alias("n")))
    named = F.col("doc_id").eqNullSafe(F.col("component_id"))
    firsts = texts.where(named)
    firsts = firsts.join(firsts.groupBy("root").agg(F.min("digest").alias("kept")), "root")
    extra = texts.where(~named).select("doc_id", "digest").union(
        firsts.where("digest != kept").select("doc_id", "digest"))
    repeated = settle(firsts.where("digest = kept and n > 1").select("doc_id", "digest"))

    def match(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        listed = listed.toDF("_listed_id", "_listed_digest")
        return rows.join(listed, F.col(id_col).eqNullSafe(F.col("_listed_id"))
                         & (F.col("_digest") == F.col("_listed_digest")), how)

    left = match(docs.withColumn("_digest", digest), extra, "left_anti")
    if not repeated.isEmpty():
        once = match(left, repeated, "left_semi").dropDuplicates([id_col, "_digest"])
        left = match(left, repeated, "left_anti").union(once)
    return left.drop("_digest")
