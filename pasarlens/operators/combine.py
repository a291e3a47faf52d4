"""Helpers for combining one-row results and attaching scalars to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pasarlens.session import settle


def combine_scalars(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    The frames are stacked by name and folded with ``max``, so no join (and no
    cartesian product) is involved; each column is filled by exactly one frame.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in cols]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The one-row side is broadcast: it is a global aggregate, so its size is one
    row by construction, and the result has exactly the rows of ``df``.
    """
    key = "_scalar_key"
    one = F.broadcast(scalars.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(one, key, "left").drop(key)


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted, each row's position inside its
    partition comes from ``monotonically_increasing_id`` (partition id in the
    upper bits, position in the lower 33), and a one-row-per-partition count
    table gives every partition its starting offset. The sorted rows are
    settled in the shared folder, so that both passes see the same partitioning.
    """
    sorted_rows = settle(df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
                         .withColumn("_part", F.shiftright(F.col("_pos"), 33))
                         .withColumn("_idx", F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1)))
                         .drop("_pos"), "global_rank")
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sort: a small, bounded table.
    offsets = counts.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("int"))
            .drop("_part", "_idx", "_off"))
