"""Tables that a stream fills exactly once, one partition per micro-batch.

A restarted stream may hand the same micro-batch over again.  Each batch overwrites only its own
partition, so a repeated one leaves the table as it was.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import define_table, ensure_schema
from .pipeline import AVAILABLE_NOW, Layout


def define_batch_table(spark: SparkSession, layout: Layout, name: str, columns: str, comment: str, quality: str) -> None:
    """Create a table with the given columns (as DDL text) and a partition for each micro-batch."""
    ensure_schema(spark, layout.schema, catalog=layout.catalog)
    schema = spark.createDataFrame([], f"{columns}, batch_id bigint").schema
    define_table(spark, layout.table(name), schema, layout.path(name), comment, {"quality": quality}, ["batch_id"])


def write_batch(rows: DataFrame, layout: Layout, name: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows as its partition of the table, and return them as written."""
    place = f"{layout.path(name)}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(place)
    rows.sparkSession.sql(f"ALTER TABLE {layout.table(name)} ADD IF NOT EXISTS PARTITION (batch_id={batch_id})")
    return rows.sparkSession.read.schema(rows.schema).parquet(place)


def start_batches(
    rows: DataFrame, layout: Layout, name: str, handle: Callable[[DataFrame, int], None], trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handle``, with the checkpoint of table ``name``."""
    writer = rows.writeStream.option("checkpointLocation", layout.checkpoint(name)).queryName(layout.query_name(name))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.foreachBatch(handle).start()
