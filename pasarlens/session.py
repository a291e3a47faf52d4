"""Session settings and shared work folders.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage, so that a lost executor never takes written data with it. Only a
local-mode session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is designed for: adaptive execution re-plans joins and
# shuffles from runtime sizes, splits skewed partitions and coalesces small
# ones, so a generous shuffle partition count can be set once for the largest
# input (see ``scale_conf``). The RocksDB state store keeps streaming state
# (emitted URLs) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Sizing for a given input volume (for example 100 TB of landed records).

    Scan splits and shuffle partitions aim at about 256 MB each, so a task's
    share fits comfortably in executor memory; the initial shuffle partition
    count covers the whole input and adaptive execution coalesces it down for
    the smaller downstream stages and splits skewed ones.
    """
    partitions = max(200, min(200_000, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "pasarlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def new_run_id() -> str:
    """A run identifier that sorts in creation order."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder,
    registered as its checkpoint folder. A cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "for intermediate and published tables")
    root = tempfile.mkdtemp(prefix="pasarlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pasarlens/{job}/{new_run_id()}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, job: str = "steps") -> DataFrame:
    """Compute ``df`` once, as a table in the shared folder, and read it from there.

    Later steps neither repeat the work nor depend on executors that are gone.
    The shuffle files behind the table are freed as soon as it is written, and
    the table itself is removed when the session's process ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
