"""Hand-worked cases for the raw field parsers and title extractors."""

import pytest
from pyspark.sql import functions as F
from pasarlens.functions.specs import extract_weight, first_term
from pasarlens.functions.text import title_key

PRICES = [
    ('"Rp 15.000"', 15000), ("15000.9", 15000), ('"rp2,500"', 2500), ('"Rp15.000,50"', 1500050),
    ('"Rp10.000 - Rp20.000"', 0), ('"IDR 5000"', 0), ('"nego"', 0), ('"-500"', -500), ('" "', 0),
    ('""', 0), (None, 0), ("null", 0), ("0", 0), ("-12.7", -12), ('"Rp\\u00a015.000"', 15000),
]
SOLD = [
    ('"10rb+"', 10000), ('"2 juta"', 2000000), ('"1.200"', 1200), ('"250+"', 250),
    ('"1.2rb"', 12000), ('"1,5rb"', 0), ('"100 terjual"', 0), ('"1jt+"', 1000000),
    ("37", 37), ("12.9", 12), (None, 0), ('" "', 0), ('"0+"', 0), ('"1 ribu"', 1000),
]


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("title,flavor,weight,variant", [
    ("Alfa Sapi Panggang 68g", "sapi_panggang", "68g", None),
    ("Wafer Keju Cokelat 100 gr Box", "cokelat", "100g", "box"),
    ("Susu 1,5 Liter Botol", "susu", "1.5ml", "botol"),
    ("Candy Lemon", "lemon", None, "can"),
    ("Keripik Bayam 2kg", "ayam", "2kg", None),
    ("Mini Pack 12x20g", None, "20g", "mini"),
    ("Wafer 5 lusin", None, None, None),
    ("Kopi 0,5 KG", None, "0.5kg", None),
    ("", None, None, None),
    (None, None, None, None),
])
def test_title_specs(spark, title, flavor, weight, variant):
    # The short vocabularies keep the relative order used by the curated table.
    flavors = ["sapi panggang", "cokelat", "keju", "green tea", "lemon", "susu", "pedas", "ayam", "sapi"]
    variants = ["mini", "pack", "box", "botol", "can"]
    df = spark.createDataFrame([(title,)], "t string")
    row = df.select(first_term(F.col("t"), flavors, as_label=True), extract_weight(F.col("t")),
                    first_term(F.col("t"), variants)).first()
    assert tuple(row) == (flavor, weight, variant)


@pytest.mark.parametrize("title,key", [
    ("** [PROMO] Wafer Keju", "wafer keju"),
    ("[A] Wafer [B]", "wafer [b]"),
    ("Wafer [X] Keju", "waferkeju"),
    # Only the first white-space run collapses: here the leading one.
    ("  Wafer\t\tKeju  Pedas ", "wafer\t\tkeju  pedas"),
    ("Wafer\t\tKeju  Pedas", "wafer keju  pedas"),
    (None, None),
])
def test_title_keys(spark, title, key):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(title_key(F.col("t"))).first()[0] == key


def test_titles_are_lowered_once_for_all_terms(spark):
    frame = spark.createDataFrame([("Permen KEJU Susu 1,5 \u212aG",), ("",), (None,)], "title string")
    found = frame.select(first_term(F.col("title"), ["susu", "keju"]).alias("term"), extract_weight(F.col("title")).alias("weight"))
    assert "contains(lower" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [tuple(r) for r in found.collect()] == [("susu", "1.5kg"), (None, None), (None, None)]
