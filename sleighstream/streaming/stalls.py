"""Alerts for sleighs that are still en route but have stopped sending.

Silence is measured between commits.  A message is all that a route commits at one time.  What a
micro-batch leaves open, routes that were en route in their last message and not yet
silent for long enough, waits for the next batch, and no other state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timecols import as_timedelta, latest_micros, micros_literal
from ..operators.enrich import validated
from ..operators.rollups import EVENT_TIME
from ..operators.sequence import previous_values
from ..session import configure, cut_lineage
from .batches import define_batch_table, start_batches, write_batch
from .pipeline import AVAILABLE_NOW, Layout

ALERTS = "stalled_sleighs"
OPEN = "stalled_sleighs_open"

MESSAGE = "route_id bigint, silent_since timestamp, stop_index int, city string"


def messages(valid: DataFrame) -> DataFrame:
    """The last stop of every message: (route_id, silent_since, stop_index, city, status)."""
    last = F.max(F.struct(EVENT_TIME, "stop_index", "city", "status")).alias("_last")
    grouped = valid.groupBy("route_id", F.col("committed_at").alias("silent_since")).agg(last)
    return grouped.select("route_id", "silent_since", "_last.stop_index", "_last.city", "_last.status")


def stalls(sent: DataFrame, newest: int, silence: str) -> tuple[DataFrame, DataFrame]:
    """Messages followed by so much silence, up to ``newest`` (epoch microseconds), and those after which it may still come."""
    wait = F.expr(f"INTERVAL '{int(as_timedelta(silence).total_seconds())}' SECOND")
    fields = ["silent_since", "stop_index", "city", "status"]
    followed = previous_values(sent, "route_id", ["silent_since"], fields)
    between = followed.where(F.col("silent_since") >= F.col("prev_silent_since") + wait)
    between = between.select("route_id", *[F.col(f"prev_{c}").alias(c) for c in fields])
    last = sent.groupBy("route_id").agg(F.max(F.struct(*fields)).alias("_last")).select("route_id", "_last.*")
    over = micros_literal(newest) >= F.col("silent_since") + wait
    found = between.unionByName(last.where(over)).where("status = 'en_route'").drop("status")
    return found.withColumn("alert_at", F.col("silent_since") + wait), last.where(~over & (F.col("status") == "en_route")).drop("status")


def start_stall_alerts(
    spark: SparkSession, raw: DataFrame, layout: Layout, silence: str = "15 minutes", trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Raise one alert for each route that is en route and sends nothing for ``silence``.

    Commits must arrive in order and whole, as they do when the stream reads the source log
    without a limit on files.
    """
    configure(spark)
    define_batch_table(spark, layout, ALERTS, f"{MESSAGE}, alert_at timestamp", "Sleighs that fell silent en route", "gold")
    define_batch_table(spark, layout, OPEN, MESSAGE, "Sleighs that may yet fall silent, after each micro-batch", "silver")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = session.table(layout.table(OPEN))
        before = stored.where(F.col("batch_id") == batch_id - 1).drop("batch_id").withColumn("status", F.lit("en_route"))
        sent = cut_lineage(messages(batch).unionByName(before))
        newest = latest_micros(sent, "silent_since")
        found, waiting = stalls(sent, newest or 0, silence)
        write_batch(found, layout, ALERTS, batch_id)
        write_batch(waiting, layout, OPEN, batch_id)

    return start_batches(validated(raw), layout, ALERTS, handle, trigger)
