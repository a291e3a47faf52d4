"""Searches through the title index find what a full scan finds."""

from datetime import datetime

import pytest

from pasarlens.operators.market import search_listings
from pasarlens.plans import title_index

# Made-up titles, some of them very short, long or without letters.
TITLES = ["Keju Pedas 68g", "KEJU manis", "pedas keju", "Crème Brûlée", "ke", "", None, "k", "a_b%c", "  ", "Keju Pedas 68g",
          "wafer " * 80 + "keju", "\U0001F36B cokelat", "x\ny"]


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rows = [(i, t, datetime(2026, 1, 1 + i)) for i, t in enumerate(TITLES)]
    products = spark.createDataFrame(rows, "id int, product_name string, timestamp timestamp_ntz")
    root = str(tmp_path_factory.mktemp("index"))
    title_index.build_title_index(products, root, blocks=64)
    return products, root


@pytest.mark.parametrize("text", ["keju", "KEJU PEDAS", "ke", "K", "", "ème", "_b%", "  ", "g", "wafer " * 30, "\U0001F36B", "none of them"])
def test_search_equals_full_scan(spark, indexed, text):
    products, root = indexed
    found = title_index.search_index(spark, root, text)
    assert found.columns == products.columns
    assert sorted(found.collect()) == sorted(search_listings(products, text).collect())


def test_dates_limit_the_search(spark, indexed):
    products, root = indexed
    found = title_index.search_index(spark, root, "keju", "2026-01-02", "2026-01-03")
    assert sorted(r.id for r in found.collect()) == [1, 2]


def test_only_blocks_with_candidates_are_opened(spark, indexed):
    folder = title_index.latest_version(spark, indexed[1])
    holders = spark.read.parquet(f"{folder}/listings").where("lower(product_name) like '%keju%'")
    blocks = sorted(r[0] for r in holders.select("_block").distinct().collect())
    assert title_index.matching_blocks(spark, folder, "keju") == blocks
    assert title_index.matching_blocks(spark, folder, "kejx") == []


def test_missing_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        title_index.search_index(spark, str(tmp_path), "keju")
