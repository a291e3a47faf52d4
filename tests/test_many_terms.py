"""Vocabularies and gazetteers of many thousand names give what testing each name would give."""

import random

from pasarlens.operators import cleaning, geo


def test_hundred_thousand_terms(spark):
    known = spark.range(100_000).selectExpr("concat('rasa ', id, '.') as term", "if(id % 2 = 0, 'flavor', 'variant') as kind",
                                            "100000 - id as priority", "id as term_id")
    titles = ["Big RASA 4998. rasa 12. 68g", "rasa 7. rasa 99999.", "none", None, "", "none"]
    found = cleaning.extract_specs(spark.createDataFrame([(t,) for t in titles], "product_name string"), known)
    rows = sorted(((r.product_name or "", r.flavor, r.weight, r.variant) for r in found.collect()), key=str)
    assert rows == sorted([("Big RASA 4998. rasa 12. 68g", "rasa_4998.", "68g", None), ("rasa 7. rasa 99999.", None, None, "rasa 99999."),
                           ("none", None, None, None), ("none", None, None, None), ("", None, None, None), ("", None, None, None)], key=str)


def test_loose_places_by_letter_groups(spark, monkeypatch):
    places = spark.createDataFrame([("Kota Baru", "A", 2, 1), ("Baru", "B", 1, 2), ("Baru", "C", 1, 3), ("Lama", None, 1, 4), (None, "D", 0, 5)],
                                   "city string, province string, priority int, place_id int")
    rows = spark.createDataFrame([("Kota Baru", 1), ("Kota Baru Timur", 2), ("Kota", 4), ("Baru", 8), ("", 16), (None, 32), ("Lama", 64), ("x", 128)],
                                 "shop_location string, sold_count long")
    totals = lambda: {r.province: (r.listings, r.units) for r in geo.province_rollup(rows, places).collect()}
    by_array = totals()
    monkeypatch.setattr(geo, "FEW", 0)
    assert totals() == by_array
    assert by_array["A"] == (2, 5)
