"""Optional corrections offered next to the default published behaviour."""

from pyspark.sql import functions as F
from pasarlens.functions.specs import first_term, pack_quantity
from pasarlens.functions.text import title_key
from pasarlens.operators.cleaning import conform_schema, union_batches
from pasarlens.schemas import PRODUCTS_SCHEMA


def test_whole_word_terms(spark):
    df = spark.createDataFrame([("Candy Lemon",), ("Permen Can Soda",)], "t string")
    got = [r[0] for r in df.select(first_term(F.col("t"), ["can"], whole_word=True)).collect()]
    assert got == [None, "can"]


def test_replace_all_title_key(spark):
    df = spark.createDataFrame([("Wafer [X] Keju [Y]",)], "t string")
    assert df.select(title_key(F.col("t"), replace_all=True)).first()[0] == "wafer keju"


def test_pack_quantity_scales_litres(spark):
    df = spark.createDataFrame([("Susu 1,5 Liter",), ("Keripik 2kg",), ("Wafer",)], "t string")
    got = [r[0] for r in df.select(pack_quantity(F.col("t"))).collect()]
    assert [(g.quantity, g.unit) if g else None for g in got] == [(1500.0, "ml"), (2000.0, "g"), None]


def test_conform_and_union(spark):
    a = spark.createDataFrame([("u1", 5)], "product_url string, price int")
    b = spark.createDataFrame([("u2", "x")], "product_url string, extra string")
    both = union_batches(a, b)
    assert both.count() == 2
    out = conform_schema(both, PRODUCTS_SCHEMA)
    assert out.columns == PRODUCTS_SCHEMA.fieldNames()
    assert dict(out.dtypes)["price"] == "bigint"


def test_percentile_threshold_quadrants(spark, small_dir):
    from pasarlens.operators.market import threshold_quadrants
    from pasarlens.sources.tables import Tables

    products = Tables(spark, small_dir).products
    out = threshold_quadrants(products, percentile=0.5)
    assert out.count() == products.count()
    counts = {r[0]: r[1] for r in out.groupBy("price_quadrant").count().collect()}
    assert set(counts) <= {"High Value", "Budget Volume", "Expensive Niche", "Avoid"} and len(counts) >= 2


def test_approximate_medians_for_buckets(spark):
    from pasarlens.operators.cleaning import relative_price_buckets

    prices = [0, 5999, 6000, 10000, 15000, 15001, 40000]
    df = spark.createDataFrame([(f"u{i}", "snacks", p) for i, p in enumerate(prices)],
                               "product_url string, subcategory string, price bigint")
    out = {r["price"]: r["median_price"] for r in relative_price_buckets(df, approx_accuracy=10000).collect()}
    assert set(out.values()) == {10000.0}
