"""Geography, validation and enrichment rules on small hand-built tables."""

import pytest
from pyspark.sql import functions as F

from pasarlens.operators import geo
from pasarlens.operators.cleaning import resolve_provinces
from pasarlens.operators.market import price_quadrants, rating_quadrants
from pasarlens.schemas import PRODUCTS_SCHEMA

GAZ = [(1, "Bandung", "Jawa Barat", 1, -6.9, 107.6), (2, "Kab. Surabaya", "Jawa Timur", 1, None, None),
       (3, "Surabaya", "Jawa Timur", 1, -7.2, 112.7), (4, "Cirebon", "Jawa Barat", 1, -6.7, 108.5),
       (5, "Cirebon", "Jawa Tengah", 2, -6.8, 108.6), (6, "Serang", "Banten", 1, -6.1, 106.1)]
GAZ_SCHEMA = "place_id bigint, city string, province string, priority int, latitude double, longitude double"


def _products(spark, rows):
    base = {c: None for c in PRODUCTS_SCHEMA.fieldNames()}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in base) for r in full], PRODUCTS_SCHEMA)


def test_province_resolution(spark):
    gaz = spark.createDataFrame(GAZ, GAZ_SCHEMA)
    locs = spark.createDataFrame([(v,) for v in ["Bandung", " Bandung ", "SURABAYA", "Kab. Serang",
                                                 "Kab. Surabaya", "Cirebon", "kab. surabaya", "", None]],
                                 "shop_location string")
    got = {r[0]: (r[1], r[2]) for r in resolve_provinces(locs, gaz).collect()}
    assert got["Bandung"] == ("Bandung", "Jawa Barat")
    assert got[" Bandung "] == ("Bandung", "Jawa Barat")
    assert got["SURABAYA"] == ("SURABAYA", "Jawa Timur")
    assert got["Kab. Serang"] == ("Kab. Serang", "Banten")
    assert got["Kab. Surabaya"] == ("Kab. Surabaya", "Jawa Timur")
    assert got["Cirebon"] == ("Cirebon", "Jawa Barat")
    assert got["kab. surabaya"] == ("kab. surabaya", "Jawa Timur")
    assert got[""] == (None, None) and got[None] == (None, None)


def test_loose_rollup_and_fallback(spark):
    gaz = spark.createDataFrame(GAZ, GAZ_SCHEMA)
    prods = _products(spark, [{"shop_location": loc, "sold_count": 1, "product_url": str(i)}
                              for i, loc in enumerate(["Bandung", "Bandung Kulon", "Surabaya Raya",
                                                       "Medan", None])])
    got = {r["province"]: r["listings"] for r in geo.province_rollup(prods, gaz).collect()}
    assert got == {"Jawa Barat": 2, "Jawa Timur": 1, "Lainnya": 2}


def test_filters_expand_provinces_and_unknown_names(spark):
    gaz = spark.createDataFrame(GAZ, GAZ_SCHEMA)
    prods = _products(spark, [{"shop_location": loc, "subcategory": sub, "product_url": str(i)}
                              for i, (loc, sub) in enumerate([("Bandung", "candy"), ("Medan", "candy"),
                                                              ("Serang", "snacks"), (" Bandung", "candy")])])
    got = {r["shop_location"] for r in geo.filter_provinces(prods, gaz, ["Jawa Barat", "Medan"]).collect()}
    assert got == {"Bandung", "Medan"}
    kept = geo.filter_market(prods, gaz, " candy,,", "Jawa Barat, Medan", "")
    assert {r["product_url"] for r in kept.collect()} == {"0", "1"}
    assert geo.filter_market(prods, gaz, "", "", "").count() == 4


def test_quadrant_hand_cases(spark):
    rows = [{"product_url": u, "sold_count": s, "rating": r, "price": p}
            for u, s, r, p in [("a", 900, 4.9, 80000), ("b", 30, 4.8, 60000),
                               ("c", 600, 4.0, 10000), ("d", 60, 4.1, 20000)]]
    prods = _products(spark, rows)
    rq = {r["product_url"]: r["quadrant"] for r in rating_quadrants(prods).collect()}
    assert rq == {"a": "Winning Formula", "b": "Hidden Gem", "c": "Volume Only", "d": "Avoid"}
    pq = {r["product_url"]: r["quadrant"] for r in price_quadrants(prods).collect()}
    assert pq == {"a": "High Value", "b": "Expensive Niche", "c": "Budget Volume", "d": "Avoid"}


def _valid_rows(n, bad_rating=False):
    return [{"product_url": f"u{i}", "price": 1000, "sold_count": 1, "review_count": 0, "rating": 4.0,
             "shop_rating": 0.0, "subcategory": "candy", "shop_location": "Bandung",
             "shop_province": "Jawa Barat", "category": "Makanan"} for i in range(n)] + (
        [{"product_url": "bad", "price": 1000, "sold_count": 1, "review_count": 0, "rating": 5.1,
          "shop_rating": 0.0, "subcategory": "candy", "shop_location": "Bandung",
          "shop_province": "Jawa Barat", "category": "Makanan"}] if bad_rating else [])


# Made-up model replies for the decoder tests.
REPLIES = [
    (1, 1, ["A", "B"], '```json\n[{"flavor": "Keju", "weight": "50 gr", "variant": " Box"}, {"flavor": null}]\n```', None),
    (2, 1, ["C"], '[{"flavor": "Balado", "weight": 12, "variant": "pack",},]', None),
    (3, 1, ["D"], "", 'I think [{"flavor": "Green Tea"}] fits'),
    (4, 1, ["E"], "Sorry, I cannot help.", None),
    (5, 1, ["F", "G"], '[{"flavor": "x"}]', None),
    (5, 2, ["F", "G"], '[{"flavor": "x"}, {"flavor": "y"}]', None),
]
