"""Distinct counts from stored daily sketches."""

from pyspark.sql import functions as F

from pasarlens.plans import reach


def observed(spark, day, first, last):
    """Made-up observations: one of each listing numbered from first to last, in two subcategories."""
    return spark.range(first, last).select(
        F.lit(day).cast("timestamp_ntz").alias("observed_at"), F.concat(F.lit("u"), "id").alias("product_url"),
        F.concat(F.lit("s"), (F.col("id") / 10).cast("int")).alias("shop_name"),
        F.when(F.col("id") % 7 > 0, (F.col("id") % 50).cast("string")).alias("shop_location"),
        F.when(F.col("id") % 2 == 0, "candy").otherwise("snacks").alias("subcategory"))


def close(found, exact):
    return abs(found - exact) <= 0.05 * exact


def test_counts_merge_over_days_and_groups(spark, tmp_path):
    root = str(tmp_path / "days")
    reach.add_days(observed(spark, "2026-01-05", 0, 20_000), root)
    reach.add_days(observed(spark, "2026-01-06", 10_000, 30_000), root)

    def counts(**span):
        return {r.subcategory: r for r in reach.count_reach(reach.read_days(spark, root, **span), "subcategory").collect()}

    both = counts()
    assert set(both) == {"candy", "snacks", None} and both[None].observations == 40_000
    assert close(both[None].listings, 30_000) and close(both["candy"].listings, 15_000)
    assert close(both[None].shops, 3_000) and close(both[None].locations, 50)
    assert close(counts(start="2026-01-06")[None].listings, 20_000)
    assert counts(end="2026-01-05")[None].observations == 20_000

    # A day that arrives again is replaced, and the other day's sketches stay.
    reach.add_days(observed(spark, "2026-01-06", 10_000, 12_000), root)
    again = counts()
    assert again[None].observations == 22_000 and close(again[None].listings, 20_000)
