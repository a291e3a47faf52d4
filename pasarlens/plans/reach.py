"""Distinct listings, shops and locations over any span of days, from daily sketches.

Distinct counts of single days do not add up, since most listings come back every
day. Each day is therefore kept as one small sketch per group and counted column.
Sketches merge, so a count over any days and groups reads no observation again,
and a new day adds only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.sources.versioned import append_day_runs, read_latest_day_runs

COUNTED = {"listings": "product_url", "shops": "shop_name", "locations": "shop_location"}
PRECISION = 14  # 16,384 registers: a standard error of 0.8 %


def add_days(observations: DataFrame, root: str, groups: tuple[str, ...] = ("subcategory",)) -> None:
    """Store the sketches of all days in ``observations``; a day that is stored already is replaced."""
    sketches = [F.hll_sketch_agg(column, PRECISION).alias(name) for name, column in COUNTED.items()]
    daily = (observations.groupBy(F.to_date("observed_at").alias("day"), *groups)
             .agg(F.count(F.lit(1)).alias("observations"), *sketches))
    append_day_runs(daily, root, "day", cluster_by=["day", *groups])


def count_reach(sketches: DataFrame, *groups: str) -> DataFrame:
    """Observations and approximate distinct counts per group, with subtotals (null stands for all)."""
    merged = [F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED]
    return sketches.cube(*groups).agg(F.sum("observations").alias("observations"), *merged)


def read_days(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The stored sketches from ``start`` to ``end``, both included; only the folders of these days are opened."""
    stored = read_latest_day_runs(spark, root, "day")
    if start:
        stored = stored.where(F.col("day") >= F.lit(start).cast("date"))
    return stored.where(F.col("day") <= F.lit(end).cast("date")) if end else stored
