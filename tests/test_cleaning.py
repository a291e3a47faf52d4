"""Table-level cleaning rules and the full cleaning job against a brute-force restatement."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import restated_cleaning as ref
from pasarlens import jobs
from pasarlens.operators import cleaning
from pasarlens.operators.market import dashboard_summary
from pasarlens.schemas import RAW_LISTING_SCHEMA
from pasarlens.sources.tables import Tables


def _raw(spark, rows):
    base = {c: None for c in RAW_LISTING_SCHEMA.fieldNames()}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in base) for r in full], RAW_LISTING_SCHEMA)


def test_relative_buckets_hand_case(spark):
    prices = [0, 5999, 6000, 10000, 15000, 15001, 40000]
    df = spark.createDataFrame([(f"u{i}", "snacks", p) for i, p in enumerate(prices)],
                               "product_url string, subcategory string, price bigint")
    out = {r["price"]: (r["median_price"], r["price_bucket"])
           for r in cleaning.relative_price_buckets(df).collect()}
    assert out[0] == (10000.0, "cheap")
    assert [out[p][1] for p in prices[1:]] == ["cheap", "mid", "mid", "mid", "expensive", "expensive"]


def test_zero_median_gives_mid(spark):
    df = spark.createDataFrame([("a", "candy", 0), ("b", "candy", 0), ("c", "candy", 5)],
                               "product_url string, subcategory string, price bigint")
    assert {r["price_bucket"] for r in cleaning.relative_price_buckets(df).collect()} == {"mid"}


def test_first_row_without_price_hides_later_good_row(spark):
    raw = _raw(spark, [
        {"source_file": "f1", "file_pos": 0, "product_url": "u", "price": None, "sold_count": "3"},
        {"source_file": "f1", "file_pos": 1, "product_url": "u", "price": "100", "sold_count": "3"},
    ])
    deduped = cleaning.dedup_listings(raw)
    assert deduped.count() == 1
    assert cleaning.drop_incomplete(deduped).count() == 0


def test_blank_and_null_urls_form_one_group(spark):
    raw = _raw(spark, [
        {"source_file": "b", "file_pos": 0, "product_url": ""},
        {"source_file": "a", "file_pos": 5, "product_url": None},
        {"source_file": "a", "file_pos": 1, "product_url": "x"},
        {"source_file": "a", "file_pos": 0, "product_url": "X"},
    ])
    rows = {(r["source_file"], r["file_pos"]) for r in cleaning.dedup_listings(raw).collect()}
    assert rows == {("a", 5), ("a", 1), ("a", 0)}


def test_result_does_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    a = cleaning.clean_listings(t.raw_listings, t.search_keywords, t.gazetteer, t.spec_terms)
    b = cleaning.clean_listings(t.raw_listings.repartition(7).orderBy(F.rand(3)), t.search_keywords,
                                t.gazetteer, t.spec_terms)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_listings_matches_restatement(spark, request, folder):
    d = request.getfixturevalue(folder)
    t = Tables(spark, d)
    expected = ref.clean([r.asDict() for r in t.raw_listings.collect()],
                         [r.asDict() for r in t.search_keywords.collect()],
                         [r.asDict() for r in t.gazetteer.collect()],
                         [r.asDict() for r in t.spec_terms.collect()])
    got = [r.asDict() for r in jobs.clean_listings(spark, d).collect()]
    key = lambda r: tuple(sorted((k, str(v)) for k, v in r.items()))
    assert Counter(map(key, got)) == Counter(map(key, expected))


def test_unique_urls_and_positive_prices(spark, tables_dir):
    df = jobs.clean_listings(spark, tables_dir)
    stats = df.agg(F.count("*"), F.countDistinct(F.struct("product_url")), F.min("price")).first()
    assert stats[0] == stats[1]
    assert stats[2] > 0


def test_dashboard_on_empty_input(spark, small_dir):
    empty = Tables(spark, small_dir).products.limit(0)
    row = dashboard_summary(empty).first()
    assert (row["total_products"], row["top_subcategory"], row["top_subcategory_units"],
            row["top_price_range"], row["sample_status"]) == (0, "-", 0, "-", "insufficient")


def test_band_totals_equal_grand_total(spark, tables_dir):
    bands = jobs.price_range_demand(spark, tables_dir).agg(F.sum("units")).first()[0]
    total = Tables(spark, tables_dir).products.agg(F.sum("sold_count")).first()[0]
    assert bands == total
