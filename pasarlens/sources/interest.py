"""Search-interest fetches: keyword to weekly interest points."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def interest_series(fetches: DataFrame) -> DataFrame:
    """One row per (fetch, keyword, point); failed fetches and keywords add nothing."""
    entries = fetches.select("fetch_id", F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at"),
                             F.explode("data").alias("keyword", "points"))
    return entries.select("fetch_id", "fetched_at", "keyword",
                          F.explode("points").alias("p")).select(
        "fetch_id", "fetched_at", "keyword", F.to_date("p.date").alias("date"),
        F.col("p.interest").alias("interest"))


def latest_interest(fetches: DataFrame, as_of: str, fresh_hours: int = 24) -> DataFrame:
    """Per keyword, the points of the newest fetch that has data for it, with freshness.

    A fetch that failed for one keyword (empty series) does not hide that
    keyword's older data; ties on fetch time go to the larger fetch id.
    """
    points = interest_series(fetches)
    chosen = (points.groupBy("keyword")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("c"))
              .select("keyword", F.col("c.fetch_id").alias("fetch_id")))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    fresh = F.col("fetched_at") > as_of_ts - F.expr(f"INTERVAL {int(fresh_hours)} HOURS")
    return (points.join(chosen, ["keyword", "fetch_id"], "left_semi")
            .select("keyword", "date", "interest", "fetch_id", "fetched_at", fresh.alias("fresh")))
