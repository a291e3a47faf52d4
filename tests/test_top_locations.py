"""Top seller locations where they are very many, few or missing."""

import pytest
from pyspark.sql import functions as F

from pasarlens.operators.market import approx_top_cities


@pytest.mark.parametrize("repeats", [1, 3])
def test_many_equally_frequent_locations_still_fill_the_list(spark, repeats):
    rows = spark.range(200_000 * repeats).select(F.concat(F.lit("place "), F.col("id") % 200_000).alias("shop_location"))
    found = approx_top_cities(rows).collect()
    assert len({r.shop_location for r in found}) == 15
    assert all(r.estimated_listings == repeats for r in found)
    assert [r["rank"] for r in found] == list(range(1, 16))


def test_frequent_and_missing_locations_lead_a_long_tail(spark):
    tail = spark.range(100_000).select(F.concat(F.lit("tail "), "id").alias("shop_location"))
    head = spark.range(9_000).select(F.when(F.col("id") % 3 > 0, F.concat(F.lit("head "), F.col("id") % 3)).alias("shop_location"))
    found = approx_top_cities(tail.union(head)).collect()
    assert len(found) == 15
    assert [(r.shop_location, r.estimated_listings) for r in found[:3]] == [("head 1", 3000), ("head 2", 3000), (None, 3000)]


def test_fewer_locations_than_asked_for(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "shop_location string")
    assert [tuple(r) for r in approx_top_cities(rows).collect()] == [("a", 2, 1), ("b", 1, 2), (None, 1, 3)]
    assert approx_top_cities(rows.where("false")).collect() == []
