"""Search API results to flat collector records.

A search result nests its seller in a ``shop`` struct and carries every field
as text. Flattening converts the numeric fields, keeps sellers of the covered
region, maps the keyword to a subcategory and keeps the first result per
product URL in collection order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pasarlens.operators.cleaning import (assign_subcategory, filter_region, first_per_group,
                                          url_group)
from pasarlens.lookups import broadcast_if_small
from pasarlens.schemas import COLLECTED_COLUMNS
from pasarlens.sources.landing import record_json, write_json_array_files

SOURCE_NAME = "search_api"
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TEXT_FIELDS = ("product_name", "category", "price_text", "price_original",
                "discount_percentage", "weight", "weight_unit")
_WHOLE_FIELDS = ("price", "sold_count", "review_count", "total_stock")


def _whole_or_fail(text: Column) -> Column:
    """0 for NULL or ''; the number for whole-number text; NULL (row dropped) otherwise."""
    return (F.when(text.isNull() | (text == ""), F.lit(0).cast("bigint"))
            .when(text.rlike(_WHOLE), text.try_cast("bigint")))


def _decimal_or_fail(text: Column) -> Column:
    return (F.when(text.isNull() | (text == ""), F.lit(0.0))
            .when(text.rlike(_DECIMAL), text.try_cast("double")))


def flatten_search_results(results: DataFrame) -> DataFrame:
    """Search results as flat records; rows whose numbers do not convert are dropped."""
    cols = {
        "collected_at": F.col("collected_at"), "keyword": F.col("keyword"),
        "position": F.col("position"),
        "shop_name": F.coalesce(F.col("shop.name"), F.lit("")),
        "shop_location": F.coalesce(F.col("shop.city"), F.lit("")),
        "shop_type": F.coalesce(F.col("shop.shop_type"), F.lit("")),
        "product_url": F.coalesce(F.col("url"), F.lit("")),
        "rating": _decimal_or_fail(F.col("rating")),
    }
    for c in _TEXT_FIELDS:
        cols[c] = F.coalesce(F.col(c), F.lit(""))
    for c in _WHOLE_FIELDS:
        cols[c] = _whole_or_fail(F.col(c))
    flat = results.select(*[v.alias(k) for k, v in cols.items()])
    return flat.dropna(subset=["rating", *_WHOLE_FIELDS])


def _as_records(flat: DataFrame, keywords: DataFrame) -> DataFrame:
    with_sub = assign_subcategory(flat.withColumn("_keyword", F.col("keyword"))
                                  .withColumn("subcategory", F.lit(None).cast("string")), keywords)
    return with_sub.withColumn(
        "timestamp", F.date_format("collected_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    ).withColumn("_source", F.lit(SOURCE_NAME))


def collect_listings(results: DataFrame, keywords: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Flat regional collector records, the first result per product URL."""
    recs = _as_records(filter_region(flatten_search_results(results), gazetteer), keywords)
    order = [F.col(c) for c in ("collected_at", "position", "keyword")]
    return first_per_group(recs, [url_group(F.col("product_url"))], order).select(*COLLECTED_COLUMNS)


def keyword_order(keywords: DataFrame) -> DataFrame:
    """(keyword, kw_order): the position of each keyword in its table's row order."""
    return keywords.select("keyword", F.col("_metadata.file_path").alias("_f"),
                           F.col("_metadata.row_index").alias("_r")).select(
        "keyword", F.dense_rank().over(Window.orderBy("_f", "_r")).alias("kw_order"))


def cap_collection(results: DataFrame, keywords: DataFrame, gazetteer: DataFrame,
                   target: int = 1000) -> DataFrame:
    """A capped collection: a fixed share per keyword, regional, first per URL, at most target.

    The per-keyword share is ``max(target div 11, 100) + 50`` results in
    collection order, taken before the region test; keywords are walked in the
    keyword table's order. The per-keyword cut is a ``row_number`` filter that
    Spark limits on each partition before shuffling.
    """
    per_keyword = max(target // 11, 100) + 50
    order = broadcast_if_small(keyword_order(keywords))
    flat = flatten_search_results(results).join(order, "keyword")
    w = Window.partitionBy("keyword").orderBy("collected_at", "position")
    capped = flat.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_keyword)
    recs = _as_records(filter_region(capped, gazetteer), keywords)
    walk = ["kw_order", "collected_at", "position"]
    kept = first_per_group(recs, [url_group(F.col("product_url"))], [F.col(c) for c in walk])
    return kept.orderBy(*walk).limit(target).select(*COLLECTED_COLUMNS)


def write_daily_landing(records: DataFrame, folder: str) -> None:
    """Write collector records as one JSON array file per run day under ``folder``."""
    df = records.withColumn("_rec", record_json(records)).withColumn(
        "run_day", F.substring("timestamp", 1, 10))
    write_json_array_files(df, folder, "run_day", ["timestamp", "product_url"], F.col("_rec"))
