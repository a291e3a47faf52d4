"""Lookups of thousands of names, broken landed files, and tables without valid rows.

All listings, terms and places here are made up for the tests.
"""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pasarlens.functions.specs import first_term, vocabulary
from pasarlens.operators import cleaning, geo
from pasarlens.sources import publish


def test_thousands_of_terms_and_places(spark):
    terms = spark.range(5000).selectExpr("concat('term', id, '.') as term", "'flavor' as kind", "id as priority", "id as term_id")
    titles = spark.createDataFrame([("Big TERM4999. and term12.",), ("none",), (None,)], "title string")
    known = vocabulary(terms, "flavor")
    assert [r[0] for r in titles.select(first_term(F.col("title"), known)).collect()] == ["term12.", None, None]
    inside = spark.createDataFrame([("xterm7. term8.",)], "title string")
    assert inside.select(first_term(F.col("title"), known, whole_word=True)).first()[0] == "term8."

    places = spark.range(5000).selectExpr("concat('City', id, '!') as city", "concat('Province', id % 7) as province",
                                          "id as priority", "id as place_id")
    rows = spark.createDataFrame([("City4999!", 2), ("in City8! now", 3), ("elsewhere", 4), (None, 5)],
                                 "shop_location string, sold_count long")
    assert {r["province"]: r["units"] for r in geo.province_rollup(rows, places).collect()} == {
        "Province1": 5, geo.FALLBACK_PROVINCE: 9}
    assert cleaning.filter_region(rows, places).count() == 2
    assert geo.filter_provinces(rows, places, ["Province1"]).count() == 1


def test_published_files_are_sorted_by_location(spark, tables_dir, tmp_path):
    products = spark.read.parquet(f"{tables_dir}/products.parquet")
    version = publish.publish_products(products, str(tmp_path))
    files = glob.glob(f"{version}/subcategory=*/*.parquet")
    assert files
    for f in files:
        found = [(x is not None, x or "") for x in pq.ParquetFile(f).read(["shop_location"])["shop_location"].to_pylist()]
        assert found == sorted(found)
