"""Declared schemas of the landed, curated and collected tables."""

from __future__ import annotations

from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_S, _I, _L, _D, _T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampNTZType()


def _schema(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One landed collector record: its file and position, then the 20 record fields.
# price and sold_count hold the JSON value as received, as JSON text.
RAW_LISTING_SCHEMA = _schema([
    ("source_file", _S), ("file_pos", _I), ("timestamp", _S), ("product_name", _S),
    ("category", _S), ("subcategory", _S), ("price", _S), ("price_text", _S),
    ("price_original", _S), ("discount_percentage", _S), ("rating", _S),
    ("sold_count", _S), ("review_count", _S), ("shop_name", _S), ("shop_location", _S),
    ("shop_type", _S), ("product_url", _S), ("weight", _S), ("weight_unit", _S),
    ("total_stock", _L), ("_keyword", _S), ("_source", _S)])
RAW_COLUMNS = RAW_LISTING_SCHEMA.fieldNames()
RECORD_COLUMNS = RAW_COLUMNS[2:]

# The curated products table, in publication order.
PRODUCTS_SCHEMA = _schema([
    ("timestamp", _T), ("shop_location", _S), ("shop_city", _S), ("shop_province", _S),
    ("product_name", _S), ("category", _S), ("subcategory", _S), ("price", _L),
    ("rating", _D), ("sold_count", _L), ("review_count", _L), ("shop_name", _S),
    ("shop_rating", _D), ("product_url", _S), ("flavor", _S), ("weight", _S),
    ("variant", _S), ("price_bucket", _S), ("rating_category", _S)])
PRODUCT_COLUMNS = PRODUCTS_SCHEMA.fieldNames()
# Columns every curated table must carry (all but the two derived labels).
REQUIRED_COLUMNS = PRODUCT_COLUMNS[:17]

# Flattened collector records built from search results.
COLLECTED_SCHEMA = _schema([
    ("timestamp", _S), ("product_name", _S), ("category", _S), ("subcategory", _S),
    ("price", _L), ("price_text", _S), ("price_original", _S), ("discount_percentage", _S),
    ("rating", _D), ("sold_count", _L), ("review_count", _L), ("shop_name", _S),
    ("shop_location", _S), ("shop_type", _S), ("product_url", _S), ("weight", _S),
    ("weight_unit", _S), ("total_stock", _L), ("_keyword", _S), ("_source", _S)])
COLLECTED_COLUMNS = COLLECTED_SCHEMA.fieldNames()
