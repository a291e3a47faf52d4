"""Geography: dashboard filters, province roll-up and map points.

The gazetteer (place, province, priority, coordinates) is a lookup.
Exact matches use size-checked broadcast joins; the loose "contains" matching
of the province roll-up works on per-location totals (aggregate first, then match):
it searches one constant array of places, or a join by letter groups if there are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.lookups import broadcast_if_small, row_count_at_most, text_list
from pasarlens.operators.terms import FEW, similar_places

FALLBACK_PROVINCE = "Lainnya"


def parse_choice(text: str | None) -> list[str]:
    """Items of a comma-separated choice: trimmed, empty items dropped."""
    if not text:
        return []
    return [item.strip() for item in text.split(",") if item.strip()]


def province_places(spark: SparkSession, gazetteer: DataFrame, provinces: list[str]) -> DataFrame:
    """Place names selected by a list of provinces.

    A known province expands to all its gazetteer cities; a name that is not a
    gazetteer province stands for a city of that name.
    """
    chosen = F.broadcast(spark.createDataFrame([(p,) for p in provinces], "name string"))
    known = gazetteer.select(F.col("province").alias("name")).distinct()
    expanded = (gazetteer.join(chosen, gazetteer["province"] == chosen["name"], "left_semi")
                .select(F.col("city").alias("place")))
    unknown = chosen.join(broadcast_if_small(known), "name", "left_anti").select(
        F.col("name").alias("place"))
    return expanded.unionByName(unknown).distinct()


def filter_provinces(products: DataFrame, gazetteer: DataFrame, provinces: list[str]) -> DataFrame:
    """Listings whose exact ``shop_location`` is a place of the chosen provinces.

    The places come from the gazetteer, so they are collected into an
    ``isin`` list: the filter then reaches the Parquet scan and skips row
    groups of the location-sorted published table.
    """
    places = province_places(products.sparkSession, gazetteer, provinces).collect()
    return products.filter(F.col("shop_location").isin([r["place"] for r in places]))


def filter_market(products: DataFrame, gazetteer: DataFrame, subcategories: str | None = None,
                  provinces: str | None = None, cities: str | None = None) -> DataFrame:
    """Dashboard filter: OR within each comma-separated list, AND between lists.

    Comparison is exact and case-sensitive on the untrimmed location; an empty
    list imposes nothing.
    """
    subs, provs, city_list = parse_choice(subcategories), parse_choice(provinces), parse_choice(cities)
    out = products
    if subs:
        out = out.filter(F.col("subcategory").isin(subs))
    if city_list:
        out = out.filter(F.col("shop_location").isin(city_list))
    if provs:
        out = filter_provinces(out, gazetteer, provs)
    return out


def filter_options(products: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Subcategory choices, and per province its known cities present in the data."""
    subs = (products.select(F.col("subcategory").alias("name")).where(F.col("name").isNotNull())
            .distinct().select(F.lit("subcategory").alias("kind"), "name",
                               F.lit(None).cast("array<string>").alias("cities")))
    present = products.select(F.col("shop_location").alias("city")).distinct()
    gaz = broadcast_if_small(gazetteer.select("city", "province").distinct())
    provs = (present.join(gaz, "city")
             .groupBy("province").agg(F.sort_array(F.collect_set("city")).alias("cities"))
             .select(F.lit("province").alias("kind"), F.col("province").alias("name"), "cities"))
    return subs.unionByName(provs)


def city_options(products: DataFrame, gazetteer: DataFrame, provinces: list[str]) -> DataFrame:
    """Distinct known cities present in the data for the chosen provinces (all if none)."""
    opts = filter_options(products, gazetteer).filter(F.col("kind") == "province")
    if provinces:
        opts = opts.filter(F.col("name").isin(provinces))
    return opts.select(F.explode("cities").alias("city")).distinct()


def _ordered_places(gazetteer: DataFrame) -> list:
    return (gazetteer.select("city", "province", "priority", "place_id")
            .where(F.col("city").isNotNull()).orderBy("priority", "place_id").collect())


def loose_province(location, places: list) -> F.Column:
    """Province by exact city, else the first place containing or contained in it."""
    cities = text_list([r["city"] for r in places])
    provinces = text_list([r["province"] for r in places])
    similar = F.filter(cities, lambda city: city.contains(location) | location.contains(city))
    city = F.when(F.array_contains(cities, location), location).otherwise(F.get(similar, F.lit(0)))
    province = F.get(provinces, F.array_position(cities, city).cast("int") - 1)
    return F.when(city.isNull(), F.lit(FALLBACK_PROVINCE)).otherwise(province)


def province_rollup(products: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Listings and units per province, matching locations to the gazetteer loosely."""
    by_location = products.groupBy("shop_location").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("sold_count").alias("units"))
    if row_count_at_most(gazetteer, FEW):
        located = by_location.withColumn("province", loose_province(F.col("shop_location"), _ordered_places(gazetteer)))
    else:
        found = similar_places(by_location.select(F.col("shop_location").alias("location")), gazetteer)
        province = F.when(F.col("location").isNull(), F.lit(FALLBACK_PROVINCE)).otherwise(F.col("province"))
        located = by_location.join(found, F.col("shop_location") == F.col("location"), "left").withColumn("province", province)
    return (located.groupBy("province").agg(F.sum("listings").alias("listings"),
                                     F.sum("units").alias("units")))


def city_points(products: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per-city totals with the coordinates of the city's preferred gazetteer row."""
    totals = (products.where(F.col("shop_city").isNotNull()).groupBy(F.col("shop_city").alias("city"))
              .agg(F.count(F.lit(1)).alias("listings"), F.sum("sold_count").alias("units")))
    best = (gazetteer.groupBy("city")
            .agg(F.min_by(F.struct("latitude", "longitude"), F.struct("priority", "place_id")).alias("p"))
            .select("city", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return totals.join(broadcast_if_small(best), "city").select(
        "city", "listings", "units", "latitude", "longitude")
