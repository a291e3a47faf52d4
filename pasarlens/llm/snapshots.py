"""Exact duplicates between published documents and new ones.

Published documents are a snapshot that never changes. It keeps its distinct
texts by digest, dealt into buckets, with one static filter for each bucket. New
documents are first grouped among themselves. Only the digests that pass the
filters, nearly all of them known ones, are joined with the snapshot, and then
the texts themselves are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pasarlens.llm import fuse
from pasarlens.llm.common import attach
from pasarlens.lookups import broadcast_if_small
from pasarlens.session import settle, work_dir

BUCKET_SIZE = 250_000  # distinct digests for each filter


def plain(text: bytes | None) -> bytes:
    """The text with each run of white space as one space; empty for null."""
    if not text:
        return b""
    inner = b" ".join(text.split())
    if not inner:
        return b" "
    return b" " * text[:1].isspace() + inner + b" " * text[-1:].isspace()


def plain_bytes(text: Column, digest: bool = False) -> Column:
    """The plain text of a column, or its SHA-256 with ``digest``."""

    @F.arrow_udf("binary")
    def compute(texts: pa.Array) -> pa.Array:
        found = (plain(t.as_py()) for t in texts)
        return pa.array([hashlib.sha256(t).digest() for t in found] if digest else list(found), pa.binary())

    return compute(text.cast("binary"))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    whole = b"".join(digests.to_pylist())
    return np.frombuffer(whole, np.uint64).reshape(len(digests), -1)[:, 0] if whole else np.empty(0, np.uint64)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def publish_snapshot(groups: DataFrame, folder: str) -> None:
    """Write distinct texts (digest, first, size) and their filters as a snapshot in ``folder``."""
    spark = groups.sparkSession
    groups.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    buckets = texts.count() // BUCKET_SIZE + 1

    def build(rows: pa.Table) -> pa.Table:
        made = fuse.build(_keys(rows["digest"]))
        return pa.table({"bucket": rows["bucket"][:1], "buckets": pa.array([buckets], pa.int32()),
                         "seed": pa.array([made.seed], pa.int32()), "bits": pa.array([made.bits], pa.int32()),
                         "cells": pa.array([made.cells.tobytes()], pa.binary())})

    filters = texts.select("digest", _bucket(buckets).alias("bucket")).groupBy("bucket").applyInArrow(
        build, "bucket int, buckets int, seed int, bits int, cells binary")
    filters.write.parquet(f"{folder}/filters")


def find_known(spark: SparkSession, groups: DataFrame, folder: str) -> DataFrame:
    """(digest, known_first, known_size) for the digests of ``groups`` that the snapshot holds."""
    filters = spark.read.parquet(f"{folder}/filters")
    top = filters.agg(F.max("buckets")).first()[0]

    def screen(rows: pa.Table, bucket: pa.Table) -> pa.Table:
        if not bucket.num_rows or not rows.num_rows:
            return rows.select(["digest"]).slice(0, 0)
        row = bucket.to_pylist()[0]
        made = fuse.Filter(row["seed"], row["bits"], np.frombuffer(row["cells"], np.uint8))
        return rows.select(["digest"]).filter(pa.array(fuse.passes(made, _keys(rows["digest"]))))

    dealt = groups.select("digest", _bucket(top or 1).alias("bucket"))
    likely = dealt.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(screen, "digest binary")
    texts = spark.read.parquet(f"{folder}/texts")
    return likely.join(texts.select("digest", F.col("first").alias("known_first"), F.col("size").alias("known_size")),
                       "digest")


def _same_bytes(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The digests among ``pairs`` whose first new and first published text are equal byte for byte."""
    wanted = broadcast_if_small(pairs.select("digest", F.explode(F.array("first.id", "known_first.id")).alias("id")).distinct())
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("text"), plain_bytes(text, digest=True).alias("_digest"))
    texts = texts.join(wanted, (F.col("_digest") == F.col("digest")) & F.col("_id").eqNullSafe(F.col("id")))
    texts = texts.select("digest", plain_bytes(F.col("text")).alias("text"))
    return texts.groupBy("digest").agg((F.min("text") == F.max("text")).alias("same")).where("same").select("digest")


def mark_copies(docs: DataFrame, is_new: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Rows for which ``is_new`` is true are the new documents, all others the
    published ones. Texts are equal when they are the same after each run of
    white space has become one space. Of equal texts one row is kept, that with
    the smallest id; rows without an id come last, and of rows that repeat an id
    any one is kept. Null texts count as empty. Columns of other names play no
    part, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = settle(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(is_new, F.lit(False)).alias("new"),
        plain_bytes(F.col(text_col), digest=True).alias("digest")), "snapshots")
    groups = settle(rows.groupBy("new", "digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("size")), "snapshots")
    published, new = groups.where("not new").drop("new"), groups.where("new").drop("new")

    folder = work_dir(spark, "snapshots")
    publish_snapshot(published, folder)
    known = settle(new.join(find_known(spark, new, folder), "digest"), "snapshots")
    known = known.join(_same_bytes(docs, known, id_col, text_col), "digest", "left_semi")
    merged = settle(known.select("digest", F.least("first", "known_first").alias("first"),
                                 (F.col("size") + F.col("known_size")).alias("size")), "snapshots")
    both = merged.withColumn("new", F.explode(F.array(F.lit(True), F.lit(False))))
    groups = settle(groups.join(merged, "digest", "left_anti").unionByName(both), "snapshots")

    marked = attach(rows, groups, ["new", "digest"], "size")
    return marked.select(F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
                         (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
