"""Delay-anomaly alerts raised as windows close in a stream.

Per-window delay counts come from a watermarked aggregation in append mode,
so each (window, group) arrives once, after it has closed; windows close in
event-time order across micro-batches.  Each micro-batch is scored in
``foreachBatch`` against a history table of the windows closed before it,
then added to that history.  A window is therefore judged only on what
was known when it closed.

Both tables are partitioned by micro-batch id.  A batch's alerts and its
history rows each overwrite their own partition folder, and the history
partition is registered last, as the batch's commit mark: a replayed batch
either finds its mark and is skipped, or rewrites the same partitions, so
nothing is written twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.models import earlier_totals, score_delay_windows, window_delay_counts, with_earlier_rate
from ..operators.rollups import EVENT_TIME, WATERMARK_DELAY
from ..session import configure
from ..sources.tables import define_table, ensure_schema
from .pipeline import AVAILABLE_NOW, Layout

HISTORY = "delay_window_history"
ALERTS = "delay_anomaly_alerts"


def _history_schema(group: str) -> StructType:
    return StructType(
        [
            StructField(group, StringType()),
            StructField("window_start", TimestampType()),
            StructField("window_end", TimestampType()),
            StructField("deliveries", LongType()),
            StructField("delayed", LongType()),
            StructField("batch_id", LongType()),
        ]
    )


def _alert_schema(group: str) -> StructType:
    return StructType(
        [
            StructField(group, StringType()),
            StructField("window_start", TimestampType()),
            StructField("window_end", TimestampType()),
            StructField("deliveries", LongType()),
            StructField("delayed", LongType()),
            StructField("delay_rate_pct", DoubleType()),
            StructField("expected_rate_pct", DoubleType()),
            StructField("z_score", DoubleType()),
            StructField("batch_id", LongType()),
        ]
    )


def define_alert_tables(spark: SparkSession, layout: Layout, group: str = "region") -> None:
    """Create the history and alert tables of a layout (partitioned by micro-batch id)."""
    ensure_schema(spark, layout.schema, catalog=layout.catalog)
    define_table(spark, layout.table(HISTORY), _history_schema(group), layout.path(HISTORY),
                 "Closed delay windows already scored", {"quality": "gold"}, ["batch_id"])
    define_table(spark, layout.table(ALERTS), _alert_schema(group), layout.path(ALERTS),
                 "Windows with improbably many delays", {"quality": "gold"}, ["batch_id"])


def alert_batch_writer(
    layout: Layout,
    group: str = "region",
    z_threshold: float = 3.0,
    min_delayed: int = 3,
    prior_rows: float = 50.0,
    prior_rate: float | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: score one micro-batch of closed windows, exactly once.

    ``prior_rate`` defaults to the delay rate of all windows before the one judged.
    A micro-batch that closes no window writes nothing.
    """
    history, alerts = layout.table(HISTORY), layout.table(ALERTS)

    def write_partition(df: DataFrame, table: str, name: str, batch_id: int) -> None:
        df.drop("batch_id").write.mode("overwrite").parquet(f"{layout.path(name)}/batch_id={batch_id}")
        df.sparkSession.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (batch_id={batch_id})")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch.isEmpty():
            return
        past = session.table(history)
        if past.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        closed = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).cache()
        try:
            totals = past.groupBy(group).agg(
                F.sum("delayed").alias("_hd"), F.sum("deliveries").alias("_hn")
            )
            counts, rate = closed, prior_rate
            if rate is None:
                before = past.agg(F.sum("delayed").alias("d"), F.sum("deliveries").alias("n")).first()
                counts, rate = with_earlier_rate(closed, before["d"] or 0, before["n"] or 0), F.col("_rate")
            before_delayed, before_deliveries = earlier_totals(counts, group)
            # One row per group value; Spark broadcasts it when its size estimate is small.
            scored_input = counts.withColumns(
                {"_bd": before_delayed, "_bn": before_deliveries}
            ).join(totals, group, "left")
            flagged = score_delay_windows(
                scored_input,
                group,
                F.coalesce(F.col("_hd"), F.lit(0)) + F.coalesce(F.col("_bd"), F.lit(0)),
                F.coalesce(F.col("_hn"), F.lit(0)) + F.coalesce(F.col("_bn"), F.lit(0)),
                rate,
                z_threshold,
                min_delayed,
                prior_rows,
            )
            write_partition(flagged, alerts, ALERTS, batch_id)
            write_partition(closed.select(*_history_schema(group).fieldNames()), history, HISTORY, batch_id)
        finally:
            closed.unpersist()

    return handle


def start_delay_alerts(
    spark: SparkSession,
    layout: Layout,
    silver: DataFrame,
    trigger: str = AVAILABLE_NOW,
    group: str = "region",
    window: str = "5 minutes",
    z_threshold: float = 3.0,
    min_delayed: int = 3,
    prior_rows: float = 50.0,
    prior_rate: float | None = None,
) -> StreamingQuery:
    """Score closed windows of a streaming silver DataFrame and add alerts as they close."""
    configure(spark)
    define_alert_tables(spark, layout, group)
    counts = window_delay_counts(silver.withWatermark(EVENT_TIME, WATERMARK_DELAY), group, window)
    handle = alert_batch_writer(layout, group, z_threshold, min_delayed, prior_rows, prior_rate)
    writer = (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", layout.checkpoint(ALERTS))
        .queryName(layout.query_name(ALERTS))
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()
