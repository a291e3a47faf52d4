"""Model enrichment of incomplete listings, with saved replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pasarlens.operators.enrichment import (REPLY_SCHEMA, ModelCall, batch_titles, call_model,
                                            decode_model_replies, fill_missing_specs,
                                            incomplete_titles)
from pasarlens.sources.versioned import read_all_versions, read_log, write_version

BATCH_ID_BITS = 42  # batch ids of one run lie below 2 ** 42


def enrich_specs(spark: SparkSession, listings: DataFrame, model: ModelCall, root: str,
                 batch_size: int = 10, max_attempts: int = 3) -> tuple[DataFrame, DataFrame]:
    """Ask ``model`` for the specs of incomplete titles and fill the blanks.

    Distinct incomplete titles are sent in batches of ``batch_size`` with up to
    ``max_attempts`` attempts. All replies are kept under ``root``, and a title
    with a usable one is never sent again, by this run or a later one; titles of
    failed batches are. Only a task that is lost before its replies are written
    repeats its calls. A batch without a usable reply leaves its rows unchanged.
    Returns (the listings with filled specs and a ``filled`` flag, the replies of
    this run).
    """
    store = f"{root}/replies"
    known = decode_model_replies(read_all_versions(spark, store, REPLY_SCHEMA)).select("title")
    titles = incomplete_titles(listings).join(known, "title", "left_anti")
    runs = read_log(spark, store).count()
    batches = batch_titles(titles, batch_size).withColumn("batch_id", F.col("batch_id") + F.lit(runs << BATCH_ID_BITS))
    saved = write_version(call_model(batches, model, max_attempts), store)
    decoded = decode_model_replies(read_all_versions(spark, store))
    return fill_missing_specs(listings, decoded), spark.read.parquet(saved)
