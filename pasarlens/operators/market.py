"""Dashboard panels over the curated products table.

Each function takes the (optionally filtered) products frame and returns one
panel. Rankings carry an explicit ``rank`` column with a unique tie-break, and
top-k panels use ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pasarlens.functions.bands import band_order, price_range, sample_status
from pasarlens.functions.text import title_key
from pasarlens.operators.combine import attach_scalars
from pasarlens.operators.combine import combine_scalars


def with_rank(top: DataFrame, *order) -> DataFrame:
    """Number the rows of a bounded (top-k) frame 1..n in the given order."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def market_overview(products: DataFrame) -> DataFrame:
    """Listings, distinct shops and distinct seller locations (exact)."""
    return products.agg(F.count(F.lit(1)).alias("listings"),
                        F.countDistinct("shop_name").alias("shops"),
                        F.countDistinct("shop_location").alias("locations"))


def approx_market_overview(products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Listings, with HyperLogLog++ estimates of distinct shops and locations."""
    return products.agg(F.count(F.lit(1)).alias("listings"),
                        F.approx_count_distinct("shop_name", rsd).alias("shops"),
                        F.approx_count_distinct("shop_location", rsd).alias("locations"))


def subcategory_demand(products: DataFrame) -> DataFrame:
    """Units and listings per subcategory, ranked by units."""
    g = products.groupBy("subcategory").agg(F.sum("sold_count").alias("units"),
                                            F.count(F.lit(1)).alias("listings"))
    return g.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("units"), F.asc_nulls_last("subcategory"))))


def price_range_demand(products: DataFrame) -> DataFrame:
    """Units, listings and lowest price per fixed price band, cheapest band first."""
    return (products.groupBy(band_order(F.col("price")).alias("band_order"),
                             price_range(F.col("price")).alias("price_range"))
            .agg(F.sum("sold_count").alias("units"), F.count(F.lit(1)).alias("listings"),
                 F.min("price").alias("min_price"))
            .select("price_range", "units", "listings", "min_price",
                    F.col("band_order").cast("int").alias("band_order")))


def top_cities(products: DataFrame, k: int = 15) -> DataFrame:
    """The k seller locations with most listings, as stored, with their units."""
    g = products.groupBy("shop_location").agg(F.count(F.lit(1)).alias("listings"),
                                              F.sum("sold_count").alias("units"))
    order = [F.desc("listings"), F.asc_nulls_last("shop_location")]
    return with_rank(g.orderBy(*order).limit(k), *order)


def _best_by_units(grouped: DataFrame, name_col: str, tie_col: str, prefix: str) -> DataFrame:
    """One row: the group with most units, ties to the smallest ``tie_col``."""
    best = grouped.agg(F.min_by(F.struct(F.col(name_col).alias("n"), F.col("units").alias("u")),
                                F.struct(-F.col("units"), F.col(tie_col))).alias("b"))
    return best.select(F.coalesce(F.col("b.n"), F.lit("-")).alias(prefix),
                       F.coalesce(F.col("b.u"), F.lit(0)).cast("bigint").alias(f"{prefix}_units"))


def dashboard_summary(products: DataFrame) -> DataFrame:
    """Headline panel: counts, best subcategory and band by units, sample verdict."""
    counts = market_overview(products).select(
        F.col("listings").alias("total_products"), F.col("shops").alias("total_shops"),
        F.col("locations").alias("total_locations"))
    # Both winners come from one small table, which Spark computes in one pass.
    cells = (products.groupBy("subcategory", band_order(F.col("price")).alias("band_order"),
                              price_range(F.col("price")).alias("price_range"))
             .agg(F.sum("sold_count").alias("units")))
    by_sub = cells.groupBy("subcategory").agg(F.sum("units").alias("units"))
    by_band = cells.groupBy("band_order", "price_range").agg(F.sum("units").alias("units"))
    top_sub = _best_by_units(by_sub, "subcategory", "subcategory", "top_subcategory")
    top_band = _best_by_units(by_band, "price_range", "band_order", "top_price_range")
    row = combine_scalars(counts, top_sub, top_band)
    return row.select("total_products", "total_shops", "total_locations", "top_subcategory",
                      "top_subcategory_units", "top_price_range", "top_price_range_units",
                      sample_status(F.col("total_products")).alias("sample_status"))


def store_distribution(products: DataFrame, k: int = 200) -> DataFrame:
    """Rated listings grouped by normalized title and subcategory, top k by units."""
    rated = products.filter(F.col("rating") > 0).withColumn("title_key", title_key(F.col("product_name")))
    g = (rated.groupBy("title_key", "subcategory")
         .agg(F.sum("sold_count").alias("units"), F.countDistinct("shop_name").alias("shops"),
              F.round(F.avg("rating"), 2).alias("mean_rating"))
         .filter(F.col("shops") > 0))
    order = [F.desc("units"), F.asc_nulls_last("title_key"), F.asc_nulls_last("subcategory")]
    return with_rank(g.orderBy(*order).limit(k), *order).select(
        "title_key", "subcategory", "units", "shops", "mean_rating", "rank")


def spec_signals(products: DataFrame, min_listings: int = 3) -> DataFrame:
    """Flavor and pack-size combinations per subcategory with at least 3 listings."""
    g = (products.filter(F.col("flavor").isNotNull() & (F.col("flavor") != ""))
         .groupBy("subcategory", "flavor", "weight")
         .agg(F.sum("sold_count").alias("units"), F.count(F.lit(1)).alias("listings"))
         .filter(F.col("listings") >= min_listings))
    w = Window.partitionBy("subcategory").orderBy(F.desc("units"), F.asc("flavor"),
                                                  F.asc_nulls_first("weight"))
    return g.withColumn("rank", F.row_number().over(w))


def top_rated_demand(products: DataFrame, k: int = 200) -> DataFrame:
    """The k best-selling rated listings with daily sales, rating and price."""
    order = [F.desc("sold_count"), F.asc("product_url")]
    top = (products.filter(F.col("rating") > 0)
           .select("product_url", "product_name", "subcategory", "sold_count", "rating", "price")
           .orderBy(*order).limit(k))
    return with_rank(top, *order).select(
        "product_url", "product_name", "subcategory", "sold_count",
        F.round(F.col("sold_count") / 30.0, 1).alias("daily_sold"), "rating", "price", "rank")


def top_revenue(products: DataFrame, k: int = 200) -> DataFrame:
    """The k listings with the highest estimated revenue (price times monthly units)."""
    order = [F.desc("estimated_revenue"), F.asc("product_url")]
    top = (products.select("product_url", "product_name", "subcategory", "price", "sold_count",
                           (F.col("price") * F.col("sold_count")).alias("estimated_revenue"))
           .orderBy(*order).limit(k))
    return with_rank(top, *order)


def top_products(products: DataFrame, k: int = 20) -> DataFrame:
    """The k listings with most monthly units."""
    order = [F.desc("sold_count"), F.asc("product_url")]
    top = (products.select("product_url", "product_name", "subcategory", "sold_count",
                           "price", "shop_location").orderBy(*order).limit(k))
    return with_rank(top, *order)


QUADRANTS_BY_RATING = {(True, True): "Winning Formula", (False, True): "Hidden Gem",
                       (True, False): "Volume Only", (False, False): "Avoid"}
QUADRANTS_BY_PRICE = {(True, True): "High Value", (True, False): "Budget Volume",
                      (False, True): "Expensive Niche", (False, False): "Avoid"}


def quadrant(high_demand, high_other, names: dict) -> F.Column:
    """Name of the (demand, other) quadrant."""
    return (F.when(high_demand & high_other, names[(True, True)])
            .when(~high_demand & high_other, names[(False, True)])
            .when(high_demand & ~high_other, names[(True, False)])
            .otherwise(names[(False, False)]))


def rating_quadrants(products: DataFrame, k: int = 200) -> DataFrame:
    """Top rated listings split at their medians of demand and rating."""
    top = top_rated_demand(products, k).withColumn(
        "demand", F.when(F.col("daily_sold") == 0, F.col("sold_count") / 30.0)
        .otherwise(F.col("daily_sold")))
    # The frame holds at most k rows, so a whole-frame window is bounded.
    whole = Window.partitionBy()
    med = top.withColumn("_md", F.median("demand").over(whole)).withColumn(
        "_mr", F.median("rating").over(whole))
    return med.select("product_url", "demand", "rating",
                      quadrant(F.col("demand") >= F.col("_md"), F.col("rating") >= F.col("_mr"),
                               QUADRANTS_BY_RATING).alias("quadrant"))


def price_quadrants(products: DataFrame, k: int = 200) -> DataFrame:
    """Top revenue listings split at their medians of demand and price."""
    top = top_revenue(products, k).withColumn("demand", F.col("sold_count") / 30.0)
    whole = Window.partitionBy()
    med = top.withColumn("_md", F.median("demand").over(whole)).withColumn(
        "_mp", F.median("price").over(whole))
    return med.select("product_url", "demand", "price",
                      quadrant(F.col("demand") >= F.col("_md"), F.col("price") >= F.col("_mp"),
                               QUADRANTS_BY_PRICE).alias("quadrant"))


def threshold_quadrants(products: DataFrame, daily_units: float = 10.0, rating: float = 4.5,
                        price: int = 50_000, percentile: float | None = None) -> DataFrame:
    """Quadrants for every listing from fixed cuts instead of medians.

    With ``percentile`` (for example 0.75) the three cuts are instead that
    approximate percentile of daily demand, rating (rated listings only) and
    price over all listings, computed in one aggregation and broadcast as one
    row.
    """
    demand = F.col("sold_count") / 30.0
    base = products.select("product_url", "rating", "price", demand.alias("demand"))
    if percentile is None:
        cut_d, cut_r, cut_p = F.lit(daily_units), F.lit(rating), F.lit(price)
    else:
        cuts = products.agg(
            F.percentile_approx(demand, percentile).alias("_cut_d"),
            F.percentile_approx(F.when(F.col("rating") != 0, F.col("rating")), percentile).alias("_cut_r"),
            F.percentile_approx("price", percentile).alias("_cut_p"))
        base = attach_scalars(base, cuts)
        cut_d, cut_r, cut_p = F.col("_cut_d"), F.col("_cut_r"), F.col("_cut_p")
    high_d = F.col("demand") >= cut_d
    return base.select(
        "product_url", "demand",
        F.when(F.col("rating") != 0, quadrant(high_d, F.col("rating") >= cut_r,
                                              QUADRANTS_BY_RATING)).alias("rating_quadrant"),
        quadrant(high_d, F.col("price") >= cut_p, QUADRANTS_BY_PRICE).alias("price_quadrant"))


def search_listings(products: DataFrame, text: str, start_date: str | None = None,
                    end_date: str | None = None) -> DataFrame:
    """Case-insensitive title search, optionally within collection dates (inclusive).

    The date range is written as plain comparisons on ``timestamp`` so that it
    reaches the Parquet scan as pushed filters and skips row groups.
    """
    cond = F.lower(F.col("product_name")).contains(text.lower())
    ts = F.col("timestamp")
    if start_date:
        cond = cond & (ts >= F.lit(start_date).cast("date").cast("timestamp_ntz"))
    if end_date:
        cond = cond & (ts < F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz"))
    return products.filter(cond)


def approx_top_cities(products: DataFrame, k: int = 15, tracked: int = 10_000) -> DataFrame:
    """The k seller locations with most listings, chosen by a frequent-items sketch.

    Each task keeps at most ``tracked`` locations, so memory and shuffle do not grow
    with their number. The sketch leaves out locations too rare for it to tell apart
    (below 0.05 % of all rows); where it names fewer than k, any others fill up the
    list. A second pass counts only the chosen locations, and exactly.
    """
    top = products.agg(F.expr(f"approx_top_k(shop_location, {k}, {tracked})").alias("top"))
    chosen = top.select(F.inline("top")).select(F.col("item").alias("chosen")).collect()  # k rows at most
    if len(chosen) < k:
        named = _in_list(products, "shop_location", chosen, "left_anti")
        chosen += named.select("shop_location").distinct().limit(k - len(chosen)).collect()
    counts = (_in_list(products, "shop_location", chosen, "left_semi").groupBy("shop_location")
              .agg(F.count(F.lit(1)).alias("estimated_listings")))
    return with_rank(counts, F.desc("estimated_listings"), F.asc_nulls_last("shop_location"))


def _in_list(df: DataFrame, column: str, values: list, how: str) -> DataFrame:
    """Rows whose ``column`` is (or, as an anti-join, is not) among a few collected rows; NULL equals NULL."""
    listed = df.sparkSession.createDataFrame([tuple(v) for v in values], "_listed string")
    return df.join(F.broadcast(listed), F.col(column).eqNullSafe(F.col("_listed")), how)
