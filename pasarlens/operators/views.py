"""Reusable views and cubes over the products table, and caller SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pasarlens.functions.bands import fixed_price_bucket
from pasarlens.operators.combine import global_rank
from pasarlens.operators.market import top_products


def with_estimated_revenue(products: DataFrame) -> DataFrame:
    """Add ``estimated_revenue = price * sold_count`` as a whole number."""
    return products.withColumn("estimated_revenue", F.col("price") * F.col("sold_count"))


def subcategory_summary(products: DataFrame) -> DataFrame:
    """Listings, units, mean price and mean rating per subcategory, ranked by units."""
    g = products.groupBy("subcategory").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("sold_count").alias("total_sold"),
        F.avg("price").alias("avg_price"), F.avg("rating").alias("avg_rating"))
    return g.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total_sold"), F.asc_nulls_last("subcategory"))))


def location_totals(products: DataFrame) -> DataFrame:
    """Listings, shops, units and mean price per seller location."""
    return products.groupBy("shop_location").agg(
        F.count(F.lit(1)).alias("listing_count"), F.countDistinct("shop_name").alias("shop_count"),
        F.sum("sold_count").alias("total_sold"), F.avg("price").alias("avg_price"))


def geographic_summary(products: DataFrame) -> DataFrame:
    """Totals per seller location, ranked by listings."""
    return global_rank(location_totals(products), [F.desc("listing_count"), F.asc_nulls_last("shop_location")])


def demand_cube(products: DataFrame) -> DataFrame:
    """Units, mean units and listings over all grouping sets of subcategory, location, bucket."""
    return (products.cube("subcategory", "shop_location", "price_bucket")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("sold_count").alias("total_sold"), F.avg("sold_count").alias("avg_sold"),
                 F.count(F.lit(1)).alias("product_count")))


def revenue_cube(products: DataFrame) -> DataFrame:
    """Total revenue, mean price and mean revenue over subcategory and price bucket."""
    rev = with_estimated_revenue(products)
    return (rev.cube("subcategory", "price_bucket")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("estimated_revenue").alias("total_revenue"),
                 F.avg("price").alias("avg_price"), F.avg("estimated_revenue").alias("avg_revenue")))


def fixed_price_buckets(products: DataFrame) -> DataFrame:
    """cheap / mid / expensive by fixed rupiah cuts."""
    return products.select("product_url", "price",
                           fixed_price_bucket(F.col("price")).alias("fixed_bucket"))


def approx_price_medians(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per subcategory (Greenwald-Khanna sketch), exact counts."""
    return products.groupBy("subcategory").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price", 0.5, accuracy).cast("bigint").alias("median_price"))


def register_views(spark: SparkSession, products: DataFrame) -> None:
    """Register ``products`` (with estimated revenue) and its three views for SQL.

    Nothing is computed until a query reads a view, so the locations carry no rank.
    """
    base = with_estimated_revenue(products)
    base.createOrReplaceTempView("products")
    top_products(products, 20).createOrReplaceTempView("top_products_by_demand")
    subcategory_summary(products).createOrReplaceTempView("subcategory_summary")
    location_totals(products).createOrReplaceTempView("geographic_summary")


def sql_over_products(spark: SparkSession, products: DataFrame, sql: str) -> DataFrame:
    """Run trusted caller SQL (Spark dialect) over ``products`` and its views."""
    register_views(spark, products)
    return spark.sql(sql)
