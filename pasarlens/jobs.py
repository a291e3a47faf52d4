"""Ready-to-run jobs over the standard table folder.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), runs one job over the whole tables and returns
its result as a DataFrame. Jobs that write (staging, publishing, exports,
incremental state) write under the session's checkpoint folder in a fresh run
folder. Parameters default to the dashboard's example choices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.functions.parsing import normalize_price, normalize_sold_count
from pasarlens.functions.specs import extract_weight, first_term, vocabulary
from pasarlens.operators import (cleaning, enrichment, geo, market, opportunity, panels, quality, temporal, titles,
                                 views)
from pasarlens.plans import history, reach, refresh, title_index
from pasarlens.session import settle, work_dir
from pasarlens.sources import interest, publish, search
from pasarlens.sources.tables import Tables
from pasarlens.sources.versioned import append_day_runs, read_latest_day_runs, read_log

DASHBOARD_SUBCATEGORIES = " chocolate,candy,, "
DASHBOARD_PROVINCES = "Batavia Raya, Brang Wetan"
DASHBOARD_CITIES = "Batavia Barat, Suroboyo Baru, Medanjaya"
PANEL_CHOICES = (" chocolate, candy ", "Batavia Raya, Brang Wetan, Medanjaya", "")
SAMPLE_SQL = ("SELECT subcategory, SUM(sold_count) AS units, SUM(estimated_revenue) AS revenue, "
              "COUNT(*) AS listings FROM products GROUP BY subcategory")


def _distinct_records(raw: DataFrame, *cols: str) -> DataFrame:
    """Distinct landed records (copies of a record are identical rows)."""
    return raw.select("source_file", "file_pos", *cols).distinct()


def _titles(raw: DataFrame) -> DataFrame:
    return raw.select("product_name").where(F.col("product_name").isNotNull()).distinct()


# ------------------------------------------------------------- cleaning

def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated products from the landed records: one row per product URL, 19 columns."""
    t = Tables(spark, tables_dir)
    return cleaning.clean_listings(t.raw_listings, t.search_keywords, t.gazetteer, t.spec_terms)


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-rupiah price of every landed record, next to the raw JSON value."""
    raw = _distinct_records(Tables(spark, tables_dir).raw_listings, "price")
    return raw.select("source_file", "file_pos", F.col("price").alias("price_raw"),
                      normalize_price(F.col("price")).alias("price"))


def normalize_sold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold of every landed record, next to the raw JSON value."""
    raw = _distinct_records(Tables(spark, tables_dir).raw_listings, "sold_count")
    return raw.select("source_file", "file_pos", F.col("sold_count").alias("sold_raw"),
                      normalize_sold_count(F.col("sold_count")).alias("sold_count"))


def extract_flavors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flavor of every distinct title: the first vocabulary term found, by priority."""
    t = Tables(spark, tables_dir)
    terms = vocabulary(t.spec_terms, "flavor")
    return _titles(t.raw_listings).select(
        "product_name", first_term(F.col("product_name"), terms, as_label=True).alias("flavor"))


def extract_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack size of every distinct title, from its first size mention."""
    titles = _titles(Tables(spark, tables_dir).raw_listings)
    return titles.select("product_name", extract_weight(F.col("product_name")).alias("weight"))


def extract_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size or packaging variant of every distinct title, by vocabulary priority."""
    t = Tables(spark, tables_dir)
    terms = vocabulary(t.spec_terms, "variant")
    return _titles(t.raw_listings).select(
        "product_name", first_term(F.col("product_name"), terms).alias("variant"))


def resolve_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean city and province of every distinct raw seller location."""
    t = Tables(spark, tables_dir)
    locations = t.raw_listings.select("shop_location").distinct()
    return cleaning.resolve_provinces(locations, t.gazetteer).select(
        "shop_location", "shop_city", "shop_province")


def relative_price_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cheap / mid / expensive of every de-duplicated listing relative to its subcategory median."""
    t = Tables(spark, tables_dir)
    priced = cleaning.prepare_priced(t.raw_listings, t.search_keywords)
    return cleaning.relative_price_buckets(priced).select(
        cleaning.url_group(F.col("product_url")).alias("product_url"), "subcategory", "price",
        "median_price", "price_bucket")


def dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first landed record of every product URL, in ingest order."""
    return cleaning.dedup_listings(Tables(spark, tables_dir).raw_listings)


def filter_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose seller location names a covered place or province."""
    t = Tables(spark, tables_dir)
    return cleaning.filter_region(t.raw_listings, t.gazetteer)


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated history: one row per listing and collection day, each day cleaned on its own."""
    t = Tables(spark, tables_dir)
    return refresh.snapshot_history(t.raw_listings, t.search_keywords, t.gazetteer, t.spec_terms)


# ------------------------------------------------------------- dashboard

def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: listings, shops, locations, best subcategory and band, sample verdict."""
    return market.dashboard_summary(Tables(spark, tables_dir).products)


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market size: listings, distinct shops, distinct seller locations."""
    return market.market_overview(Tables(spark, tables_dir).products)


def approx_market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market size with sketch-based distinct counts, for very large inputs."""
    return market.approx_market_overview(Tables(spark, tables_dir).products)


def subcategory_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and listings per subcategory, ranked by demand."""
    return market.subcategory_demand(Tables(spark, tables_dir).products)


def price_range_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, listings and lowest price per fixed price band."""
    return market.price_range_demand(Tables(spark, tables_dir).products)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen seller locations with most listings."""
    return market.top_cities(Tables(spark, tables_dir).products)


def filter_market(spark: SparkSession, tables_dir: str, subcategories: str = DASHBOARD_SUBCATEGORIES,
                  provinces: str = DASHBOARD_PROVINCES, cities: str = DASHBOARD_CITIES) -> DataFrame:
    """Listings under the dashboard's subcategory, province and city choices."""
    t = Tables(spark, tables_dir)
    return geo.filter_market(t.products, t.gazetteer, subcategories, provinces, cities)


def filtered_dashboard(spark: SparkSession, tables_dir: str,
                       subcategories: str = DASHBOARD_SUBCATEGORIES,
                       provinces: str = DASHBOARD_PROVINCES,
                       cities: str = DASHBOARD_CITIES) -> DataFrame:
    """The dashboard headline over the listings the filters keep."""
    return market.dashboard_summary(
        filter_market(spark, tables_dir, subcategories, provinces, cities))


def filtered_panels(spark: SparkSession, tables_dir: str, choices: tuple[str, str, str] = PANEL_CHOICES) -> DataFrame:
    """Every dashboard panel and the map over the chosen subcategories, provinces and cities.

    The store distribution of the same listings is written to the shared folder.
    """
    chosen = filter_market(spark, tables_dir, *choices)
    market.store_distribution(chosen).write.parquet(f"{work_dir(spark, 'filtered_panels')}/store_distribution")
    return panels.dashboard_panels(chosen, Tables(spark, tables_dir).gazetteer)


def filtered_quadrants(spark: SparkSession, tables_dir: str,
                       choices: tuple[str, str, str] = PANEL_CHOICES) -> DataFrame:
    """Demand-by-rating quadrants of the chosen listings, split at their own medians."""
    return market.rating_quadrants(filter_market(spark, tables_dir, *choices))


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen seller locations with most listings, estimated without counting each location."""
    return market.approx_top_cities(Tables(spark, tables_dir).products)


def filter_provinces(spark: SparkSession, tables_dir: str,
                     provinces: tuple[str, ...] = ("Pasundan Kulon", "Medanjaya")) -> DataFrame:
    """Listings located in the cities of chosen provinces (unknown names act as cities)."""
    t = Tables(spark, tables_dir)
    return geo.filter_provinces(t.products, t.gazetteer, list(provinces)).select(
        "product_url", "shop_location")


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter choices: subcategories, and per province its cities present in the data."""
    t = Tables(spark, tables_dir)
    return geo.filter_options(t.products, t.gazetteer)


def city_options(spark: SparkSession, tables_dir: str,
                 provinces: tuple[str, ...] = ("Batavia Raya", "Banten Lor")) -> DataFrame:
    """City choices for chosen provinces."""
    t = Tables(spark, tables_dir)
    return geo.city_options(t.products, t.gazetteer, list(provinces))


def search_listings(spark: SparkSession, tables_dir: str, text: str = "KEJU",
                    start_date: str = "2026-07-01", end_date: str = "2026-07-31") -> DataFrame:
    """Case-insensitive title search within a collection-date range."""
    return market.search_listings(Tables(spark, tables_dir).products, text, start_date, end_date)


def indexed_search(spark: SparkSession, tables_dir: str, texts: tuple[str, ...] = ("keju", "Wafer", "ml"),
                   blocks: int = 16) -> DataFrame:
    """Listings found for each search text through an index of the titles, built once for all of them."""
    root = work_dir(spark, "title_index")
    title_index.build_title_index(Tables(spark, tables_dir).products, root, blocks)
    found = [title_index.search_index(spark, root, text).select(F.lit(text).alias("search_text"), "product_url",
                                                                "product_name", "price", "sold_count")
             for text in texts]
    return reduce(DataFrame.unionByName, found)


def store_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand against shop count per normalized title: the 200 best-selling rated groups."""
    return market.store_distribution(Tables(spark, tables_dir).products)


def spec_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flavor and pack-size combinations that sell, per subcategory."""
    return market.spec_signals(Tables(spark, tables_dir).products)


def top_rated_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 best-selling rated listings with daily sales, for the demand-rating chart."""
    return market.top_rated_demand(Tables(spark, tables_dir).products)


def rating_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-by-rating quadrants of the top rated listings, split at their medians."""
    return market.rating_quadrants(Tables(spark, tables_dir).products)


def top_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 listings with the highest estimated revenue."""
    return market.top_revenue(Tables(spark, tables_dir).products)


def price_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-by-price quadrants of the top revenue listings, split at their medians."""
    return market.price_quadrants(Tables(spark, tables_dir).products)


def threshold_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quadrants of every listing from fixed cuts."""
    return market.threshold_quadrants(Tables(spark, tables_dir).products)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty listings with most monthly units."""
    return market.top_products(Tables(spark, tables_dir).products)


def province_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and units per province for the map, with loose place matching."""
    t = Tables(spark, tables_dir)
    return geo.province_rollup(t.products, t.gazetteer)


def city_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city totals with coordinates, for a heat map."""
    t = Tables(spark, tables_dir)
    return geo.city_points(t.products, t.gazetteer)


# ------------------------------------------------------------- quality

def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight data-quality checks over the curated listings, in one pass.

    The report is written to the shared folder, where the published tables lie.
    """
    report = f"{work_dir(spark, 'validation')}/report"
    quality.validate_listings(Tables(spark, tables_dir).products).coalesce(1).write.parquet(report)
    return spark.read.parquet(report)


def validation_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overall validation verdict naming the failed checks."""
    return quality.validation_verdict(Tables(spark, tables_dir).products)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the products into clean and quarantined tables; returns the quarantine."""
    root = work_dir(spark, "quarantine")
    good, bad = quality.split_quarantine(Tables(spark, tables_dir).products)
    good.write.parquet(f"{root}/clean")
    bad.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("product_url", "reasons")


def spec_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings have a flavor, a weight and a variant."""
    return quality.spec_coverage(Tables(spark, tables_dir).products)


def province_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per province, unmapped ones together."""
    return quality.province_coverage(Tables(spark, tables_dir).products)


def collection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected records per subcategory and the ten most frequent locations."""
    t = Tables(spark, tables_dir)
    return quality.collection_summary(t.raw_listings, t.search_keywords)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, mean price and rating, units per subcategory and in total."""
    return quality.run_summary(Tables(spark, tables_dir).products)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the curated listings for question answering."""
    return quality.dataset_profile(Tables(spark, tables_dir).products)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, fill and distinct values of every column of the products table."""
    return quality.column_profile(Tables(spark, tables_dir).products)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and verdict of the table published on every run day.

    The report is kept by day in the shared folder, where a later run of a day replaces its row.
    """
    t = Tables(spark, tables_dir)
    root = f"{work_dir(spark, 'run_history')}/report"
    report = history.run_history(t.raw_listings, t.search_keywords, t.gazetteer, t.spec_terms)
    append_day_runs(report.coalesce(1), root, "run_day")
    return read_latest_day_runs(spark, root, "run_day").select(*report.columns)


def listing_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with their versions over time; shops and daily sales are written beside them."""
    return history.build_warehouse(spark, snapshot_history(spark, tables_dir), work_dir(spark, "listing_warehouse"))


# ------------------------------------------------------------- enrichment

def enrichment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed and failed titles of every batch of saved model replies, and in total."""
    return enrichment.enrichment_report(Tables(spark, tables_dir).model_replies)


def decode_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved model replies decoded into one spec row per title."""
    return enrichment.decode_model_replies(Tables(spark, tables_dir).model_replies)


def fill_missing_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank flavor, weight and variant filled from decoded replies, never overwriting."""
    t = Tables(spark, tables_dir)
    decoded = enrichment.decode_model_replies(t.model_replies)
    return enrichment.fill_missing_specs(t.products, decoded).select(
        "product_url", "flavor", "weight", "variant", "filled")


# ------------------------------------------------------------- opportunity

def best_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, listings and rank of every price band within each subcategory."""
    return opportunity.best_price_points(Tables(spark, tables_dir).products)


def price_volume_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand-by-price segments at subcategory medians with revenue shares."""
    return opportunity.price_volume_segments(Tables(spark, tables_dir).products)


def geo_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each product's sales are across cities."""
    return opportunity.geo_concentration(Tables(spark, tables_dir).products)


def underserved_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with high demand but few shops."""
    return opportunity.underserved_cities(Tables(spark, tables_dir).products)


def regional_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level of each city within each subcategory."""
    return opportunity.regional_price_index(Tables(spark, tables_dir).products)


def attribute_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of units with price, rating and review count per subcategory."""
    return opportunity.attribute_correlations(Tables(spark, tables_dir).products)


def market_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flavors with strong demand but few shops in their subcategory."""
    return opportunity.market_gaps(Tables(spark, tables_dir).products)


def top_spec_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling flavor, weight and variant per subcategory."""
    return opportunity.top_spec_values(Tables(spark, tables_dir).products)


def entry_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spec and price band with most units per shop, per subcategory."""
    return opportunity.entry_specs(Tables(spark, tables_dir).products)


def shop_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each subcategory's demand the best-selling sellers hold."""
    return opportunity.shop_concentration(Tables(spark, tables_dir).products)


def pack_size_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per 100 g or 100 ml and demand by pack size."""
    return opportunity.pack_size_prices(Tables(spark, tables_dir).products)


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observed price change of a listing, with its size and direction."""
    return temporal.price_change_events(Tables(spark, tables_dir).listing_observations)


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-08T00:00:00") -> DataFrame:
    """Expected units of each listing for the four weeks from ``as_of`` on."""
    return temporal.demand_forecast(Tables(spark, tables_dir).listing_observations, as_of)


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observed price change of a listing."""
    return temporal.price_changes(Tables(spark, tables_dir).listing_observations)


def weekly_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings observed for the first time, per week and subcategory."""
    return temporal.weekly_entries(Tables(spark, tables_dir).listing_observations)


# ------------------------------------------------------------- views

def subcategory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subcategory view: listings, units, mean price and rating."""
    return views.subcategory_summary(Tables(spark, tables_dir).products)


def geographic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location view: listings, shops, units and mean price."""
    return views.geographic_summary(Tables(spark, tables_dir).products)


def demand_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units over all groupings of subcategory, location and price bucket."""
    return views.demand_cube(Tables(spark, tables_dir).products)


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue over all groupings of subcategory and price bucket."""
    return views.revenue_cube(Tables(spark, tables_dir).products)


def fixed_price_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cheap / mid / expensive by fixed rupiah cuts."""
    return views.fixed_price_buckets(Tables(spark, tables_dir).products)


def approx_price_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median price per subcategory, for very large inputs."""
    return views.approx_price_medians(Tables(spark, tables_dir).products)


def sql_over_products(spark: SparkSession, tables_dir: str, sql: str = SAMPLE_SQL) -> DataFrame:
    """Caller SQL over the products view and its companion views."""
    products = Tables(spark, tables_dir).products
    return views.sql_over_products(spark, products, sql)


# ------------------------------------------------------------- temporal

def period_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per subcategory by day, week and month from last observations."""
    return temporal.period_demand(Tables(spark, tables_dir).listing_observations)


def product_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each listing's units."""
    return temporal.product_growth(Tables(spark, tables_dir).listing_observations)


def demand_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly demand growth per subcategory, labelled."""
    return temporal.demand_momentum(Tables(spark, tables_dir).listing_observations)


def distribution_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly reached cities per product and week, with the running total."""
    return temporal.distribution_spread(Tables(spark, tables_dir).listing_observations)


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units split into weekly trend, weekday effect and remainder."""
    return temporal.seasonal_decomposition(Tables(spark, tables_dir).listing_observations)


def traction_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten listings gaining and the ten losing units fastest."""
    return temporal.traction_movers(Tables(spark, tables_dir).listing_observations)


# ------------------------------------------------------------- sources and sinks

def collect_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten search results; also lands them as one JSON array file per run day."""
    t = Tables(spark, tables_dir)
    records = settle(search.collect_listings(t.search_results, t.search_keywords, t.gazetteer), "collect_listings")
    search.write_daily_landing(records, f"{work_dir(spark, 'collect_listings')}/landing")
    return records


def cap_collection(spark: SparkSession, tables_dir: str, target: int = 1000) -> DataFrame:
    """A capped regional collection with a fixed share per keyword."""
    t = Tables(spark, tables_dir)
    return search.cap_collection(t.search_results, t.search_keywords, t.gazetteer, target)


def interest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-interest fetches as (fetch, keyword, date, interest) points."""
    return interest.interest_series(Tables(spark, tables_dir).interest_fetches)


def latest_interest(spark: SparkSession, tables_dir: str,
                    as_of: str = "2026-07-05T00:00:00") -> DataFrame:
    """The newest usable search-interest series per keyword, with freshness."""
    return interest.latest_interest(Tables(spark, tables_dir).interest_fetches, as_of)


def stage_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records staged per run day (a rerun of a day supersedes it), read back."""
    root = f"{work_dir(spark, 'stage_snapshots')}/staged"
    refresh.stage_snapshots(Tables(spark, tables_dir).raw_listings, root)
    return refresh.read_staged(spark, root)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table exported as CSV and read back with its schema."""
    folder = f"{work_dir(spark, 'csv_round_trip')}/products_csv"
    publish.write_products_csv(Tables(spark, tables_dir).products, folder)
    return publish.read_products_csv(spark, folder)


def publish_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table published as a new version, read back."""
    root = f"{work_dir(spark, 'publish_products')}/products"
    publish.publish_products(Tables(spark, tables_dir).products, root)
    return publish.read_published(spark, root)


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products table opened for queries with estimated revenue."""
    return publish.load_products(spark, f"{tables_dir.rstrip('/')}/products.parquet")


# ------------------------------------------------------------- batch plans

def refresh_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily batch: stage, clean, publish, validate and summarize."""
    t = Tables(spark, tables_dir)
    result = refresh.refresh_products(spark, t.raw_listings, t.search_keywords, t.gazetteer,
                                      t.spec_terms, work_dir(spark, "refresh_products"))
    return result.published


def refresh_products_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily batch with specs filled from saved model replies."""
    t = Tables(spark, tables_dir)
    result = refresh.refresh_products(spark, t.raw_listings, t.search_keywords, t.gazetteer,
                                      t.spec_terms, work_dir(spark, "refresh_products_enriched"),
                                      replies=t.model_replies)
    return result.published


def incremental_refresh(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Merge the landed run days in ``runs`` successive runs, then once more (a no-op)."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "incremental_refresh")
    staged, merged = f"{root}/staged", f"{root}/merged"
    refresh.stage_snapshots(t.raw_listings, staged)
    days = sorted(r[0] for r in read_log(spark, staged).select("day").where("day is not null").distinct().collect())
    cuts = [days[min(len(days) - 1, (i + 1) * len(days) // runs - 1)] for i in range(runs)] if days else []
    for cut in cuts + [None]:
        refresh.incremental_refresh(spark, staged, t.search_keywords, t.gazetteer, t.spec_terms, merged,
                                    through_day=str(cut) if cut else None)
    return refresh.read_merged(spark, merged)


# ------------------------------------------------------------- names

def standardize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standard name (brand, product, flavor, weight) for the titles of each product."""
    t = Tables(spark, tables_dir)
    return titles.standardize_titles(t.products, t.spec_terms)


def bilingual_flavors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per flavor with Indonesian and English names counted as one."""
    t = Tables(spark, tables_dir)
    return opportunity.bilingual_flavors(t.products, t.spec_terms)


# ------------------------------------------------------------- what follows what

def record_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every landed record: published, dropped, a repeat or hidden by a dropped one."""
    return quality.record_lineage(Tables(spark, tables_dir).raw_listings)


def launch_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How new listings fare in the months after they appear."""
    return temporal.launch_cohorts(Tables(spark, tables_dir).listing_observations)


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales after a price was cut, kept or raised."""
    return temporal.price_response(Tables(spark, tables_dir).listing_observations)


def interest_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether search interest runs ahead of sales, and by how many weeks."""
    return temporal.interest_lead(latest_interest(spark, tables_dir), Tables(spark, tables_dir).listing_observations)


def active_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings, shops and locations seen per subcategory and month, with totals, from daily sketches.

    They are approximate, mostly within 2 %. A null subcategory or month stands for all.
    """
    root = f"{work_dir(spark, 'active_market')}/days"
    reach.add_days(Tables(spark, tables_dir).listing_observations, root)
    days = reach.read_days(spark, root).withColumn("month", F.trunc("day", "month"))
    return reach.count_reach(days, "subcategory", "month")
