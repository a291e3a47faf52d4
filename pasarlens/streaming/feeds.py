"""Structured Streaming jobs over landed files.

Sources are file streams (new files only, progress kept in a checkpoint), so
a restart resumes where the last committed micro-batch ended. Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` functions whose writes are
idempotent: they append rows that readers deduplicate, or new day runs that
supersede older ones, so a replayed batch adds nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StructType

from pasarlens.operators.cleaning import curate_priced, prepare_priced, url_group
from pasarlens.functions.parsing import parse_iso_timestamp
from pasarlens.schemas import PRODUCT_COLUMNS, RAW_COLUMNS, RAW_LISTING_SCHEMA
from pasarlens.sources.landing import parse_landed_files
from pasarlens.sources.versioned import append_day_runs, read_latest_day_runs


STAGED_SCHEMA = StructType(list(RAW_LISTING_SCHEMA.fields)).add("snapshot_date", "date")


def read_file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing in ``folder``, oldest files first."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_json_landing_stream(spark: SparkSession, folder: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw listing rows from JSON files landing anywhere under ``folder``.

    Each new file is read whole and parsed as the batch reader does, so
    ``source_file`` and ``file_pos`` keep the ingest order.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(F.col("value"), F.col("_metadata.file_path").alias("path"))
    return parse_landed_files(files, folder)


def _run(writer, available_now: bool):
    trigger = writer.trigger(availableNow=True) if available_now else writer
    query = trigger.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_new_listings(stream: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True):
    """Emit each non-blank product URL once, ever, with one of its records' positions.

    ``dropDuplicates`` keeps every emitted URL in the state store (checkpointed),
    which is what "once, across restarts" requires; on large feeds configure the
    RocksDB state store provider so the state lives off-heap.
    """
    firsts = (stream.where(url_group(F.col("product_url")).isNotNull())
              .select("product_url", "source_file", "file_pos").dropDuplicates(["product_url"]))
    writer = (firsts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def stream_snapshot_history(stream: DataFrame, keywords: DataFrame, gazetteer: DataFrame,
                            terms: DataFrame, root: str, checkpoint: str,
                            available_now: bool = True):
    """Keep the per-day cleaned history current from a stream of landed records.

    Each micro-batch appends its records to a staging area partitioned by
    collection day, then rebuilds every day it touched from all staged records
    of that day (so late records rebuild their own day) and writes those days as
    new runs of the history table. Copies of a record (repeated files, replayed
    batches) collapse in the first-record-per-URL step, so they change nothing.
    """
    staged_root, history_root = f"{root}/staged_by_day", f"{root}/history"
    day = "snapshot_date"

    def upkeep(batch: DataFrame, batch_id: int) -> None:
        # Landed files hold a run's day and a few late records, so every task writes few days.
        touched = Observation()
        (batch.select(*RAW_COLUMNS).withColumn(day, F.to_date(parse_iso_timestamp(F.col("timestamp"))))
         .observe(touched, F.collect_set(F.col(day).cast("string")).alias("days"))
         .write.mode("append").partitionBy(day).parquet(staged_root))
        days = [date.fromisoformat(d) for d in touched.get["days"]]  # days in this batch
        if days:
            rebuild_days(batch.sparkSession, days)

    def rebuild_days(spark: SparkSession, days: list[date]) -> None:
        # Replayed or repeated records collapse in the first-row-per-URL step.
        staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_root).where(F.col(day).isin(days))
        priced = prepare_priced(staged, keywords, [day])
        # Kept only for this batch, in the order of the history's files: the medians
        # and the rows are read from here, and nothing is shuffled after it.
        priced = priced.select(day, *[c for c in PRODUCT_COLUMNS if c in priced.columns]).repartitionByRange(
            day, "product_url").persist()
        try:
            append_day_runs(curate_priced(priced, gazetteer, terms, [day]), history_root, day)
        finally:
            priced.unpersist()

    writer = stream.writeStream.foreachBatch(upkeep).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot history kept by ``stream_snapshot_history``."""
    return read_latest_day_runs(spark, f"{root}/history", "snapshot_date")


def late_observation(observed_at, ingested_at, close_after_days: int = 2):
    """True when an observation arrives after its week closed (week end + 2 days)."""
    week_start = F.date_trunc("week", observed_at)
    closes = week_start + F.expr(f"INTERVAL {7 + close_after_days} DAYS")
    return ingested_at > closes


WEEKLY_SCHEMA = "week_start date, subcategory string, units bigint, listings bigint"


def _instant(local: Column) -> Column:
    """A zone-free time as an instant, read as UTC whatever the session's zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                               local.cast("timestamp_ntz")))


def stream_weekly_demand(stream: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True, close_after_days: int = 2):
    """Weekly units per subcategory from the observation stream; each week emitted once.

    The stream arrives in ``ingested_at`` order, which is the job's clock. A week
    closes ``close_after_days`` after its end; an observation that arrives later is
    dropped. Spark keeps the last observation of each listing only for open weeks:
    every arrival also adds a tick to the event times, set back by
    ``close_after_days``, so the watermark passes a week's end just when the week
    closes. Spark then emits the week and drops its state, and the file sink adds
    nothing twice after a restart.

    A week after which nothing arrives stays open. To close it, land a row that has
    a later ``ingested_at`` and nothing else: it is only a tick.
    """
    on_time = ~late_observation(F.col("observed_at"), F.col("ingested_at"), close_after_days)
    tick = _instant(F.col("ingested_at") - F.expr(f"INTERVAL {close_after_days} DAYS"))
    observed = F.struct("observed_at", "product_url", "subcategory", "sold_count")
    events = F.array(F.struct(F.when(on_time, _instant(F.date_trunc("week", "observed_at"))).alias("at"), observed.alias("seen")),
                     F.struct(tick.alias("at"), F.lit(None).cast(stream.select(observed).schema[0].dataType).alias("seen")))
    timed = stream.select(F.explode(events).alias("e")).select("e.at", "e.seen.*").where("at is not null").withWatermark("at", "1 second")
    week = F.window("at", "7 days", startTime="4 days")  # the first Monday after the epoch's start
    last = timed.groupBy(week.alias("week"), "product_url").agg(
        F.max_by(F.struct("subcategory", "sold_count"), F.col("observed_at")).alias("last"), F.count("observed_at").alias("seen"))
    weekly = last.where("seen > 0").groupBy("week", F.col("last.subcategory").alias("subcategory")).agg(
        F.sum("last.sold_count").alias("units"), F.count(F.lit(1)).alias("listings"))
    week_start = F.date_add(F.lit("1970-01-01").cast("date"), (F.unix_seconds("week.start") / 86400).cast("int"))
    writer = (weekly.select(week_start.alias("week_start"), "subcategory", "units", "listings").writeStream.format("parquet")
              .option("path", f"{root}/weekly").option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def read_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The closed weeks emitted by ``stream_weekly_demand``."""
    return spark.read.schema(WEEKLY_SCHEMA).parquet(f"{root}/weekly")
