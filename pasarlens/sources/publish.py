"""Publishing and opening the curated products table, and CSV export."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.operators.views import register_views, with_estimated_revenue
from pasarlens.schemas import PRODUCT_COLUMNS, PRODUCTS_SCHEMA
from pasarlens.sources.versioned import read_latest, write_version

# Files hold a narrow range of locations and are sorted, so that Parquet statistics
# let filters on location, price and units skip data. The partition column leads,
# or the partitioned write would sort the rows anew.
PUBLISH_SORT = ["subcategory", "shop_location", "price", "sold_count"]

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "quoteAll": "true",
    "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ProductsTableError(RuntimeError):
    """The published products table is missing or empty."""


def publish_products(products: DataFrame, root: str) -> str:
    """Publish a new version of the products table under ``root``, by subcategory."""
    ranged = products.select(*PRODUCT_COLUMNS).repartitionByRange(*PUBLISH_SORT)
    return write_version(ranged, root, partition_by=["subcategory"],
                         sort_within=PUBLISH_SORT)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest published products version, in the table's column order."""
    return read_latest(spark, root, PRODUCTS_SCHEMA).select(*PRODUCT_COLUMNS)


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """One published products version (a folder written by ``publish_products``)."""
    return (spark.read.option("basePath", version).schema(PRODUCTS_SCHEMA).parquet(version)
            .select(*PRODUCT_COLUMNS))


def load_products(spark: SparkSession, path: str, view: str = "products",
                  register: bool = True) -> DataFrame:
    """Open a products table for queries, with ``estimated_revenue``.

    Raises ``ProductsTableError`` when the table is missing or has no rows.
    Registers it (and its views) for SQL as ``products``.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise ProductsTableError(f"products table not found at {path}") from err
    if df.isEmpty():
        raise ProductsTableError(f"products table at {path} has no rows")
    df = df.select(*PRODUCT_COLUMNS)
    if register:
        register_views(spark, df)
    return with_estimated_revenue(df)


def write_products_csv(products: DataFrame, folder: str) -> None:
    """Write the products table as UTF-8 CSV files with a header row."""
    products.select(*PRODUCT_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read products CSV files back with the declared 19-column schema."""
    return spark.read.schema(PRODUCTS_SCHEMA).options(**CSV_OPTIONS).csv(folder)
