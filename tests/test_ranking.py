"""Distributed ranking equals a single-window ranking."""

from pyspark.sql import Window, functions as F

from pasarlens.operators.combine import global_rank


def test_global_rank_matches_row_number(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(5000).select("id", (F.col("id") % 97).alias("a"), F.when(
            F.col("id") % 13 == 0, None).otherwise(F.col("id").cast("string")).alias("b"))
        order = [F.desc("a"), F.asc_nulls_last("b"), F.asc("id")]
        got = {r["id"]: r["rank"] for r in global_rank(df, order).collect()}
        want = {r["id"]: r["rank"]
                for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
        assert got == want and sorted(got.values()) == list(range(1, 5001))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
