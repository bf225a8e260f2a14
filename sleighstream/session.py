"""Session settings and the shared working folder for table data and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job relies on.  Event times are naive UTC text,
# so the session zone is pinned to UTC; TIMESTAMP_MICROS keeps min/max
# statistics in written Parquet so time filters can skip row groups.  Window
# state of the gold streams lives in RocksDB (off the JVM heap) with
# changelog checkpoints, so large state does not pressure executor memory.
# A task that writes few partitions of a table keeps a file open for each; with
# more, it has to sort the rest of its rows by partition first.  Rows take many
# times their compressed size in a task's memory, so tasks read small pieces of files
# and shuffles.  Gold tables group by more windows than the 128 beyond which Spark
# sorts all further rows to collect distinct places.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the delivery jobs need and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for streaming checkpoints, written tables and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir``, which a cluster points
    at storage every executor can reach (HDFS, S3, ...).  Without that
    setting, a session on one machine uses a ``sleighstream`` folder below the configured
    table warehouse (``spark.sql.warehouse.dir``), and one on a cluster raises ``ValueError``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sleighstream"
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the working folder for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint and continue from the written copy.

    Used where a derived frame feeds several branches of one job: the branches
    read the checkpointed files instead of recomputing the frame, and a lost
    executor does not send the job back to the source.  The checkpoint folder
    is the session's (``spark.checkpoint.dir``); only when none is configured
    is one set below the working folder.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
