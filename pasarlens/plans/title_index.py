"""Title search through an index, for tables too large to scan for every search.

The index lists the three-letter pieces of every distinct title, sorted by piece,
and keeps the listings in blocks by title. A search looks up the pieces of its
text, which reads a narrow range of the index, and then opens only the blocks of
titles that hold them all. What it finds there is checked as a full scan would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.operators.market import search_listings
from pasarlens.operators.terms import letter_groups
from pasarlens.session import new_run_id
from pasarlens.sources.versioned import append_log, latest_version

PIECE = 3
MOST_PIECES = 10  # as many values of a list as Parquet compares one by one; more add little


def text_pieces(text: str) -> list[str]:
    """Pieces that together cover a lower-cased text of three letters or more."""
    starts = [*range(0, len(text) - PIECE, PIECE), len(text) - PIECE]
    return sorted({text[at:at + PIECE] for at in starts})[:MOST_PIECES]


def build_title_index(products: DataFrame, root: str, blocks: int = 512) -> str:
    """Write a new version of the index under ``root``; listings without a title are left out.

    Readers keep the former version until this one is complete. Blocks should hold
    some 100 MB each. Pieces found in very many titles are split by title.
    """
    title = F.lower("product_name")
    block = F.pmod(F.xxhash64(title), F.lit(blocks)).cast("int")
    run_id = new_run_id()
    folder = f"{root.rstrip('/')}/version={run_id}"
    titled = products.where(F.col("product_name").isNotNull())
    (titled.withColumn("_block", block).repartitionByRange("_block", "timestamp")
     .sortWithinPartitions("_block", "timestamp").write.partitionBy("_block").parquet(f"{folder}/listings"))
    pieces = titled.select(title.alias("title"), block.alias("block")).distinct().select(
        F.explode(letter_groups(F.col("title"), PIECE, filler=" " * (PIECE - 1))).alias("piece"), F.xxhash64("title").alias("title"), "block")
    (pieces.repartitionByRange("piece", "title").sortWithinPartitions("piece", "title")
     .write.parquet(f"{folder}/pieces"))
    append_log(products.sparkSession, root.rstrip("/"), run_id)
    return folder


def matching_blocks(spark: SparkSession, folder: str, text: str) -> list[int]:
    """Blocks with a title that has all pieces of ``text``; at most as many as the index has."""
    index, text = spark.read.parquet(f"{folder}/pieces"), text.lower()
    if len(text) < PIECE:
        found = index.where(F.col("piece").startswith(text))
    else:
        wanted = text_pieces(text)
        found = (index.where(F.col("piece").isin(wanted)).groupBy("title", "block")
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(wanted)))
    return sorted(r[0] for r in found.select("block").distinct().collect())


def search_index(spark: SparkSession, root: str, text: str, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Listings whose title holds ``text`` in any case, as ``search_listings`` finds them in the whole table."""
    folder = latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no title index under {root}")
    listings = spark.read.parquet(f"{folder}/listings")
    opened = listings.where(F.col("_block").isin(matching_blocks(spark, folder, text))).drop("_block")
    return search_listings(opened, text, start_date, end_date)
