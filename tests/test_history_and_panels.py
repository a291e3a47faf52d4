"""Filtered panels, run history, listing versions, forecasts and reports."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pasarlens import jobs
from pasarlens.operators import market, opportunity
from pasarlens.sources.tables import Tables


def test_panels_of_a_selection_agree_and_no_choice_gives_the_whole_market(spark, tables_dir):
    sums = {r["panel"]: (r["n"], r["u"]) for r in jobs.filtered_panels(spark, tables_dir).groupBy("panel").agg(
        F.sum("listings").alias("n"), F.sum("units").alias("u")).collect()}
    assert sums["subcategory"] == sums["price_range"] == sums["province"]
    everything = jobs.filtered_panels(spark, tables_dir, ("", "", ""))
    cities = {(r["label"], r["listings"], r["units"], r["position"]) for r in everything.where("panel = 'city'").collect()}
    assert cities == {(r["shop_location"], r["listings"], r["units"], r["rank"])
                      for r in jobs.top_cities(spark, tables_dir).collect()}


def test_forecast_beats_the_last_level(spark, tables_dir):
    forecast = jobs.demand_forecast(spark, tables_dir)
    actual = jobs.product_growth(spark, tables_dir).select("product_url", "week_start", "units")

    def error(c):
        return F.avg(F.abs(F.log1p(c) - F.log1p(F.greatest("units", F.lit(0)))))

    got = forecast.join(actual, ["product_url", "week_start"]).agg(
        F.count(F.lit(1)), error(F.col("forecast_units")), error(F.greatest("last_units", F.lit(0)))).first()
    assert got[0] >= 500 and got[1] < got[2]
    assert forecast.where("forecast_units is null or forecast_units < 0").isEmpty()


def test_pack_sizes_are_scaled_before_prices_are_compared(spark):
    rows = [("Kopi 0,5 kg", 10_000, 1), ("Kopi 500 gram", 20_000, 2), ("Jus 1,5 Liter", 15_000, 3),
            ("Permen 12x20g", 2_000, 4), ("Permen", 1, 5), ("Permen 0g", 1, 6)]
    sold = spark.createDataFrame(rows, "product_name string, price long, sold_count long").withColumn(
        "subcategory", F.lit("snacks"))
    assert {tuple(r)[1:] for r in opportunity.pack_size_prices(sold).collect()} == {
        ("g", 500.0, 2, 3, 3000.0), ("ml", 1500.0, 1, 3, 1000.0), ("g", 20.0, 1, 4, 10_000.0)}


def test_estimated_cities_are_close_to_the_exact_ones(spark, tables_dir):
    products = Tables(spark, tables_dir).products
    exact = {r["shop_location"]: r["count"] for r in products.groupBy("shop_location").count().collect()}
    allowed = 0.005 * sum(exact.values())
    got = market.approx_top_cities(products).collect()
    assert len(got) == 15 and all(0 <= r["estimated_listings"] - exact[r["shop_location"]] <= allowed for r in got)
