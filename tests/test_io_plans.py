"""Round trips, publication, staging reruns and the batch plans."""

from collections import Counter

from pyspark.sql import functions as F

import restated_cleaning as ref
from pasarlens import jobs
from pasarlens.schemas import PRODUCT_COLUMNS
from pasarlens.session import work_dir
from pasarlens.sources import publish
from pasarlens.sources.tables import Tables


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_csv_round_trip_is_exact(spark, odd_dir):
    products = Tables(spark, odd_dir).products
    # A made-up awkward row: quotes, commas, newline, tabs, no-break spaces, non-ASCII.
    awkward = products.limit(1).withColumn("product_name", F.lit('Kue "Spesial", isi\n2\tCrème ✨')) \
        .withColumn("shop_location", F.lit("  Batavia\t")).withColumn("product_url", F.lit("awkward"))
    data = products.unionByName(awkward)
    folder = f"{work_dir(spark, 'test_csv')}/csv"
    publish.write_products_csv(data, folder)
    back = publish.read_products_csv(spark, folder)
    assert bag(back, PRODUCT_COLUMNS) == bag(data, PRODUCT_COLUMNS)


def test_publish_replaces_previous_version(spark, small_dir):
    products = Tables(spark, small_dir).products
    root = f"{work_dir(spark, 'test_publish')}/products"
    publish.publish_products(products.limit(5), root)
    publish.publish_products(products, root)
    assert bag(publish.read_published(spark, root)) == bag(products.select(*PRODUCT_COLUMNS))


def test_load_products_fails_on_missing_and_empty(spark, small_dir):
    import pytest

    with pytest.raises(publish.ProductsTableError):
        publish.load_products(spark, f"{work_dir(spark, 'test_load')}/nothing", register=False)
    empty = f"{work_dir(spark, 'test_load')}/empty"
    Tables(spark, small_dir).products.limit(0).write.parquet(empty)
    with pytest.raises(publish.ProductsTableError):
        publish.load_products(spark, empty, register=False)
    loaded = publish.load_products(spark, f"{small_dir}/products.parquet")
    assert loaded.where(F.col("estimated_revenue") != F.col("price") * F.col("sold_count")).count() == 0
    assert spark.sql("SELECT count(*) FROM products").first()[0] == loaded.count()


def test_refresh_publishes_the_cleaned_table(spark, small_dir):
    published = jobs.refresh_products(spark, small_dir)
    assert bag(published) == bag(jobs.clean_listings(spark, small_dir))


def test_incremental_refresh_equals_full_refresh(spark, small_dir):
    assert bag(jobs.incremental_refresh(spark, small_dir, runs=3)) == \
        bag(jobs.clean_listings(spark, small_dir))


def test_snapshot_history_cleans_each_day_on_its_own(spark, small_dir):
    t = Tables(spark, small_dir)
    raw = [r.asDict() for r in t.raw_listings.collect()]
    kw = [r.asDict() for r in t.search_keywords.collect()]
    gaz = [r.asDict() for r in t.gazetteer.collect()]
    terms = [r.asDict() for r in t.spec_terms.collect()]
    by_day = {}
    for r in raw:
        by_day.setdefault(r["timestamp"][:10], []).append(r)
    expected = Counter()
    for rows in by_day.values():
        for rec in ref.clean(rows, kw, gaz, terms):
            expected[tuple(str(rec[c]) for c in ("product_url", "timestamp", "price", "price_bucket"))] += 1
    got = Counter(tuple(str(r[c]) for c in ("product_url", "timestamp", "price", "price_bucket"))
                  for r in jobs.snapshot_history(spark, small_dir).collect())
    assert got == expected


def test_latest_interest_skips_failed_keyword_fetches(spark):
    from pasarlens.sources.interest import latest_interest

    # Made-up fetches: the newer fetch failed for "kopi".
    fetches = spark.createDataFrame([
        (1, "2026-07-01T00:00:00", {"kopi": [("2026-06-01", 5)], "teh": [("2026-06-01", 7)]}),
        (2, "2026-07-04T12:00:00.5", {"kopi": [], "teh": [("2026-06-01", 9)]}),
    ], "fetch_id bigint, fetched_at string, data map<string, array<struct<date: string, interest: int>>>")
    got = {r["keyword"]: (r["fetch_id"], r["interest"], r["fresh"])
           for r in latest_interest(fetches, "2026-07-05T00:00:00").collect()}
    assert got == {"kopi": (1, 5, False), "teh": (2, 9, True)}


def test_new_listing_stream_over_landed_json(spark, small_dir):
    from pasarlens.sources.search import collect_listings, write_daily_landing
    from pasarlens.streaming.feeds import read_json_landing_stream, stream_new_listings

    t = Tables(spark, small_dir)
    records = collect_listings(t.search_results, t.search_keywords, t.gazetteer)
    root = work_dir(spark, "test_json_stream")
    days = sorted(r[0] for r in records.select(F.substring("timestamp", 1, 10)).distinct().collect())
    half = days[len(days) // 2]
    early = records.where(F.substring("timestamp", 1, 10) < half)
    late = records.where(F.substring("timestamp", 1, 10) >= half)
    for i, part in enumerate([early, late]):
        write_daily_landing(part, f"{root}/landing/wave={i}")
        stream = read_json_landing_stream(spark, f"{root}/landing", max_files_per_trigger=5)
        stream_new_listings(stream, f"{root}/sink", f"{root}/checkpoint")
    got = [r[0] for r in spark.read.parquet(f"{root}/sink").select("product_url").collect()]
    want = {r[0] for r in records.where(F.col("product_url") != "").select("product_url").collect()}
    assert len(got) == len(set(got)) and set(got) == want
