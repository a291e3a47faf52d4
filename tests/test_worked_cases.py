"""Opportunity and trend questions on a few made-up rows, with results worked out by hand."""

import datetime

from pasarlens.operators import opportunity
from pasarlens.schemas import PRODUCT_COLUMNS, PRODUCTS_SCHEMA


def table(spark, columns, *rows):
    """Product rows with the given columns; all others are NULL."""
    names = columns.split()
    return spark.createDataFrame([tuple(dict(zip(names, row)).get(c) for c in PRODUCT_COLUMNS) for row in rows], PRODUCTS_SCHEMA)


def rows(df, columns=None):
    found = df.select(*(columns or df.columns)).collect()
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in found), key=str)


def test_best_price_points_share_ranks(spark):
    products = table(spark, "subcategory price sold_count", ("candy", 4999, 10), ("candy", 5000, 4), ("candy", 14999, 6),
                     ("candy", 15000, 3), ("snacks", 150000, 1))
    assert rows(opportunity.best_price_points(products), ["subcategory", "price_range", "units", "listings", "rank"]) == [
        ("candy", "15K-30K", 3, 1, 3), ("candy", "5K-15K", 10, 2, 1), ("candy", "< 5K", 10, 1, 1), ("snacks", "150K+", 1, 1, 1)]


def test_price_volume_segments_split_at_the_medians(spark):
    # Medians: units 20 of (10, 20, 30), price 200 of (100, 200, 400).
    products = table(spark, "subcategory price sold_count", ("candy", 100, 30), ("candy", 200, 20), ("candy", 400, 10))
    assert rows(opportunity.price_volume_segments(products), ["subcategory", "segment", "listings", "revenue", "revenue_share"]) == [
        ("candy", "Budget Volume", 1, 3000, 0.272727), ("candy", "Expensive Niche", 1, 4000, 0.363636),
        ("candy", "High Value", 1, 4000, 0.363636)]


def test_geo_concentration_of_one_title(spark):
    products = table(spark, "product_name shop_city sold_count", ("** Wafer", "A", 30), ("[PROMO] wafer", "A", 30), ("Wafer", "B", 40),
                     ("Wafer", None, 99), ("Stik", "A", 0))
    assert rows(opportunity.geo_concentration(products), ["title_key", "city_count", "units", "top_city_share", "hhi"]) == [
        ("stik", 1, 0, None, None), ("wafer", 2, 100, 0.6, 0.52)]


def test_underserved_cities(spark):
    # Units: A 50, B 10, C 30 (median 30); shops: A 1, B 2, C 0 (median 1).
    products = table(spark, "shop_city shop_name sold_count", ("A", "s", 20), ("A", "s", 30), ("B", "t", 5), ("B", "u", 5), ("C", None, 30))
    assert rows(opportunity.underserved_cities(products), ["city", "units", "shops", "units_per_shop", "rank"]) == [
        ("A", 50, 1, 50.0, 1), ("C", 30, 0, None, 2)]


def test_regional_price_index(spark):
    # City means 100 and 300: mean 200, sample deviation 141.42; the subcategory's mean price is 200 with the row without a city.
    products = table(spark, "subcategory shop_city price", ("candy", "A", 100), ("candy", "B", 300), ("candy", None, 200), ("snacks", "A", 5))
    assert rows(opportunity.regional_price_index(products), ["subcategory", "city", "listings", "mean_price", "price_ratio", "z_score"]) == [
        ("candy", "A", 1, 100.0, 0.5, -0.707107), ("candy", "B", 1, 300.0, 1.5, 0.707107), ("snacks", "A", 1, 5.0, 1.0, None)]


def test_market_gaps(spark):
    # Units: keju 9, susu 5, madu 1 (median 5); shops: keju 1, susu 1, madu 2 (median 1).
    products = table(spark, "subcategory flavor shop_name sold_count", ("candy", "keju", "s", 9), ("candy", "susu", "t", 5),
                     ("candy", "madu", "s", 1), ("candy", "madu", "t", 0), ("candy", " ", "t", 100))
    assert rows(opportunity.market_gaps(products), ["subcategory", "flavor", "units", "shops", "units_per_shop", "rank"]) == [
        ("candy", "keju", 9, 1, 9.0, 1), ("candy", "susu", 5, 1, 5.0, 2)]


def test_top_spec_values_keep_ties(spark):
    products = table(spark, "subcategory flavor weight sold_count", ("candy", "keju", "5g", 4), ("candy", "susu", "5g", 4), ("candy", "madu", "", 3))
    assert rows(opportunity.top_spec_values(products), ["subcategory", "attribute", "value", "units"]) == [
        ("candy", "flavor", "keju", 4), ("candy", "flavor", "susu", 4), ("candy", "weight", "5g", 8)]


def observations(spark, *seen):
    """(listing, day of 2026 from Monday 5 January, units, price)."""
    start = datetime.datetime(2026, 1, 5)
    return spark.createDataFrame([(url, start + datetime.timedelta(days=day), "candy", units, price) for url, day, units, price in seen],
                                 "product_url string, observed_at timestamp_ntz, subcategory string, sold_count long, price long")
