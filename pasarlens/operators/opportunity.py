"""Opportunity questions: price points, segments, concentration, gaps and specs.

Medians here are exact (``median`` aggregates value counts partially on every
partition). They are computed per group with ``groupBy`` and joined back, never
with a window over listing-sized partitions. Per-subcategory tables are
broadcast: curated subcategories come from the bounded keyword map (plus one
default), so such a table has a handful of rows by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pasarlens.functions.bands import band_order, price_range
from pasarlens.functions.flavors import flavor_names
from pasarlens.functions.specs import first_term, pack_quantity
from pasarlens.functions.text import is_blank, title_key
from pasarlens.lookups import text_list
from pasarlens.operators.combine import attach_scalars, global_rank
from pasarlens.operators.market import QUADRANTS_BY_PRICE, quadrant


def best_price_points(products: DataFrame) -> DataFrame:
    """Units, listings and competition rank of each price band within its subcategory."""
    g = (products.groupBy("subcategory", price_range(F.col("price")).alias("price_range"))
         .agg(F.sum("sold_count").alias("units"), F.count(F.lit(1)).alias("listings")))
    # One row per (subcategory, band): at most six rows per window partition.
    return g.withColumn("rank", F.rank().over(
        Window.partitionBy("subcategory").orderBy(F.desc("units"))).cast("int"))


def price_volume_segments(products: DataFrame) -> DataFrame:
    """Demand-by-price segments at subcategory medians, with revenue shares."""
    d = products.select("subcategory", "price", "sold_count",
                        (F.col("sold_count") / 30.0).alias("demand"))
    medians = d.groupBy("subcategory").agg(F.median("demand").alias("m_d"),
                                           F.median("price").alias("m_p"))
    seg = (d.join(F.broadcast(medians), d["subcategory"].eqNullSafe(medians["subcategory"]))
           .select(d["*"], "m_d", "m_p")
           .withColumn("segment", quadrant(F.col("demand") >= F.col("m_d"),
                                           F.col("price") >= F.col("m_p"), QUADRANTS_BY_PRICE)))
    g = seg.groupBy("subcategory", "segment").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.col("price") * F.col("sold_count")).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("subcategory"))
    return g.withColumn("revenue_share", F.try_divide(F.col("revenue"), F.nullif(total, F.lit(0))))


def geo_concentration(products: DataFrame) -> DataFrame:
    """Per title key: city count, units, top city's share and sum of squared shares."""
    keyed = (products.withColumn("title_key", title_key(F.col("product_name")))
             .where(F.col("title_key").isNotNull() & F.col("shop_city").isNotNull()))
    per_city = keyed.groupBy("title_key", "shop_city").agg(F.sum("sold_count").alias("cu"))
    g = per_city.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("city_count"), F.sum("cu").alias("units"),
        F.max("cu").alias("top"), F.sum(F.col("cu").cast("double") * F.col("cu")).alias("sq"))
    u = F.col("units").cast("double")
    return g.select("title_key", "city_count", "units",
                    F.when(F.col("units") != 0, F.col("top") / u).alias("top_city_share"),
                    F.when(F.col("units") != 0, F.col("sq") / (u * u)).alias("hhi"))


def _demand_vs_shops(g: DataFrame, partition: list[str], label: str) -> DataFrame:
    """Keep groups at or above the median units and at or below the median shops."""
    if partition:
        med = g.groupBy(*partition).agg(F.median("units").alias("_mu"), F.median("shops").alias("_ms"))
        j = g.join(F.broadcast(med), partition)
    else:
        med = g.agg(F.median("units").alias("_mu"), F.median("shops").alias("_ms"))
        j = attach_scalars(g, med)
    kept = j.filter((F.col("units") >= F.col("_mu")) & (F.col("shops") <= F.col("_ms")))
    kept = kept.withColumn("units_per_shop", F.when(F.col("shops") != 0, F.col("units") / F.col("shops")))
    order = [F.desc_nulls_last("units_per_shop"), F.asc(label)]
    if not partition:
        return global_rank(kept.drop("_mu", "_ms"), order)
    w = Window.partitionBy(*partition).orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(w)).drop("_mu", "_ms")


def underserved_cities(products: DataFrame) -> DataFrame:
    """Cities with units at or above the city median and shops at or below it."""
    g = (products.where(F.col("shop_city").isNotNull()).groupBy(F.col("shop_city").alias("city"))
         .agg(F.sum("sold_count").alias("units"), F.countDistinct("shop_name").alias("shops")))
    return _demand_vs_shops(g, [], "city").select("city", "units", "shops", "units_per_shop", "rank")


def market_gaps(products: DataFrame) -> DataFrame:
    """Flavors with strong demand but few shops within their subcategory."""
    g = (products.where(~is_blank(F.col("flavor"))).groupBy("subcategory", "flavor")
         .agg(F.sum("sold_count").alias("units"), F.countDistinct("shop_name").alias("shops")))
    return _demand_vs_shops(g, ["subcategory"], "flavor").select(
        "subcategory", "flavor", "units", "shops", "units_per_shop", "rank")


def regional_price_index(products: DataFrame) -> DataFrame:
    """Mean price per (subcategory, city), its ratio to the subcategory mean and z-score."""
    sub_mean = products.groupBy("subcategory").agg(F.avg("price").alias("sub_mean"))
    city = (products.where(F.col("shop_city").isNotNull())
            .groupBy("subcategory", F.col("shop_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price")))
    spread = city.groupBy("subcategory").agg(
        F.avg("mean_price").alias("_cm"), F.stddev_samp("mean_price").alias("_cs"),
        F.count(F.lit(1)).alias("_n"))
    j = (city.join(F.broadcast(sub_mean), "subcategory").join(F.broadcast(spread), "subcategory"))
    z = F.when((F.col("_n") >= 2) & (F.col("_cs") != 0),
               (F.col("mean_price") - F.col("_cm")) / F.col("_cs"))
    return j.select("subcategory", "city", "listings", "mean_price",
                    (F.col("mean_price") / F.col("sub_mean")).alias("price_ratio"), z.alias("z_score"))


def attribute_correlations(products: DataFrame) -> DataFrame:
    """Pearson correlation of units with price, rating and review count per subcategory.

    NULL when a subcategory has fewer than two rows or either column is
    constant there (guarded, since ``corr`` divides by zero in that case).
    """
    long = products.selectExpr(
        "subcategory", "cast(sold_count as double) as y",
        "stack(3, 'price', cast(price as double), 'rating', cast(rating as double), "
        "'review_count', cast(review_count as double)) as (attribute, x)")
    g = long.groupBy("subcategory", "attribute").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"), F.stddev_samp("y").alias("_sy"))
    corr = F.when((F.col("n") >= 2) & (F.col("_sx") != 0) & (F.col("_sy") != 0),
                  F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")))
    return g.select("subcategory", "attribute", "n", corr.alias("correlation"))


def top_spec_values(products: DataFrame) -> DataFrame:
    """Best-selling flavor, weight and variant per subcategory (all ties returned)."""
    long = products.selectExpr(
        "subcategory", "sold_count",
        "stack(3, 'flavor', flavor, 'weight', weight, 'variant', variant) as (attribute, value)")
    g = (long.where(~is_blank(F.col("value")))
         .groupBy("subcategory", "attribute", "value").agg(F.sum("sold_count").alias("units")))
    best = g.groupBy("subcategory", "attribute").agg(F.max("units").alias("_best"))
    return (g.join(best, ["subcategory", "attribute"])
            .where(F.col("units") == F.col("_best")).drop("_best")
            .select("subcategory", "attribute", "value", "units"))


def entry_specs(products: DataFrame, min_listings: int = 3) -> DataFrame:
    """Per subcategory, the (flavor, weight, variant, band) with most units per shop."""
    g = (products.groupBy("subcategory", "flavor", "weight", "variant",
                          price_range(F.col("price")).alias("price_range"))
         .agg(F.sum("sold_count").alias("units"), F.count(F.lit(1)).alias("listings"),
              F.countDistinct("shop_name").alias("shops"))
         .where((F.col("listings") >= min_listings) & (F.col("shops") > 0))
         .withColumn("units_per_shop", F.col("units") / F.col("shops")))
    # min over an ordering struct: most units per shop, then most units, then the
    # smallest flavor, weight, variant and band (NULLs sort first in a struct).
    best = g.groupBy("subcategory").agg(F.min(F.struct(
        (-F.col("units_per_shop")).alias("neg_ups"), (-F.col("units")).alias("neg_units"),
        "flavor", "weight", "variant", "price_range", "units", "listings",
        "units_per_shop")).alias("b"))
    return best.select("subcategory", "b.flavor", "b.weight", "b.variant", "b.price_range",
                       "b.units", "b.listings", "b.units_per_shop")


def shop_concentration(products: DataFrame, top: int = 5) -> DataFrame:
    """How much of each subcategory's demand a few sellers hold.

    Per subcategory: shops with a name, their units, the best-selling shop and
    its share, the share of the ``top`` best-selling shops and the
    Herfindahl index over shop shares (NULL shares when units are 0). The top
    shops come from a ``row_number`` filter that Spark limits per partition
    before the shuffle.
    """
    per_shop = (products.where(F.col("shop_name").isNotNull())
                .groupBy("subcategory", "shop_name").agg(F.sum("sold_count").alias("su")))
    totals = per_shop.groupBy("subcategory").agg(
        F.count(F.lit(1)).alias("shops"), F.sum("su").alias("units"),
        F.sum(F.col("su").cast("double") * F.col("su")).alias("_sq"),
        F.min_by(F.struct("su", F.col("shop_name")), F.struct(-F.col("su"), F.col("shop_name"))).alias("_best"))
    w = Window.partitionBy("subcategory").orderBy(F.desc("su"), F.asc("shop_name"))
    top_units = (per_shop.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top)
                 .groupBy("subcategory").agg(F.sum("su").alias("_top")))
    u = F.col("units").cast("double")
    return (totals.join(top_units, "subcategory")
            .select("subcategory", "shops", "units", F.col("_best.shop_name").alias("top_shop"),
                    F.when(F.col("units") != 0, F.col("_best.su") / u).alias("top_shop_share"),
                    F.when(F.col("units") != 0, F.col("_top") / u).alias("top5_share"),
                    F.when(F.col("units") != 0, F.col("_sq") / (u * u)).alias("hhi")))


def pack_size_prices(products: DataFrame) -> DataFrame:
    """Demand and median price per 100 g or 100 ml of every pack size in a subcategory.

    The size is the first one a title mentions; listings without one are left out.
    """
    sized = products.withColumn("pack", pack_quantity(F.col("product_name"))).select(
        "subcategory", F.col("pack.unit").alias("unit"), F.round("pack.quantity", 3).alias("amount"), "price",
        "sold_count").where("amount > 0")
    return sized.groupBy("subcategory", "unit", "amount").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("sold_count").alias("units"),
        F.median(100 * F.col("price") / F.col("amount")).alias("median_unit_price"))


def bilingual_flavors(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Listings and units per subcategory and flavor, Indonesian and English names as one.

    A listing has the first flavor, by priority, of which any name occurs in its
    title, also inside a word. Listings without a flavor are left out.
    """
    names = flavor_names(terms).orderBy("priority", "flavor", "name").collect()  # the vocabulary
    flavor_of = F.map_from_arrays(text_list([r["name"] for r in names]), text_list([r["flavor"].replace(" ", "_") for r in names]))
    found = first_term(F.col("product_name"), [r["name"] for r in names])
    return (products.withColumn("flavor", F.element_at(flavor_of, found)).where("flavor is not null")
            .groupBy("subcategory", "flavor").agg(F.count(F.lit(1)).alias("listings"), F.sum("sold_count").alias("units")))
