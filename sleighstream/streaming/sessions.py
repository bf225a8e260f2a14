"""Stretches of uninterrupted work, as session windows that merge when a late report joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.rollups import EVENT_TIME, WATERMARK_DELAY
from ..session import configure
from ..sources.tables import define_table, ensure_schema
from .pipeline import AVAILABLE_NOW, Layout

SESSIONS = "work_sessions"


def work_sessions(valid: DataFrame, pause: str = "5 minutes", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Reports, gifts and delays of each route between pauses longer than ``pause``.

    On a stream a session is written once the newest event time is ``pause`` and ``delay`` past its last
    report, and rows that come later still are dropped.  In a batch all sessions are returned.
    """
    source = valid.withWatermark(EVENT_TIME, delay) if valid.isStreaming else valid
    grouped = source.groupBy("route_id", F.session_window(EVENT_TIME, pause).alias("session")).agg(
        F.max(EVENT_TIME).alias("session_end"),
        F.count(F.lit(1)).alias("reports"),
        F.sum("num_gifts").cast("long").alias("gifts"),
        F.count_if(F.col("status") == "delayed").alias("delayed"),
    )
    return grouped.select("route_id", F.col("session.start").alias("session_start"), "session_end", "reports", "gifts", "delayed")


def start_work_sessions(valid: DataFrame, layout: Layout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Write the finished sessions of streamed rows to their table."""
    spark = configure(valid.sparkSession)
    sessions = work_sessions(valid)
    ensure_schema(spark, layout.schema, catalog=layout.catalog)
    define_table(spark, layout.table(SESSIONS), sessions.schema, layout.path(SESSIONS), "Stretches of uninterrupted work", {"quality": "gold"})
    writer = sessions.writeStream.option("checkpointLocation", layout.checkpoint(SESSIONS)).queryName(layout.query_name(SESSIONS))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.toTable(layout.table(SESSIONS))
