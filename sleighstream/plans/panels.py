"""Refreshing the dashboard from stored layer tables.

Every panel is answered from one stored silver or gold table and written to a
table of its own, which the dashboard reads.  The raw log is never touched.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import latest_micros
from ..operators.rollups import BY_GIFT_TYPE, BY_REGION, EVENT_TIME, OVERALL_PROGRESS, SUMMARY_REALTIME, TOP_CITIES
from ..session import configure
from ..sources.tables import ensure_schema, overwrite_table
from ..streaming import pipeline
from . import dashboard
from .layers import EVENTS_FILE


@dataclass(frozen=True)
class Panel:
    """A panel's name, the layer table that it reads, and its query.

    Queries of recent rows in silver take the newest event time as well.
    """

    name: str
    source: str
    query: Callable[..., DataFrame]
    recent: bool = False


PANELS = [
    Panel("progress_kpis", OVERALL_PROGRESS.name, dashboard.progress_kpis),
    Panel("success_delay_trend", OVERALL_PROGRESS.name, dashboard.success_delay_trend),
    Panel("summary_card", OVERALL_PROGRESS.name, dashboard.summary_card),
    Panel("completion_trend", SUMMARY_REALTIME.name, dashboard.completion_trend),
    Panel("distance_trend", SUMMARY_REALTIME.name, dashboard.distance_trend),
    Panel("fleet_performance", SUMMARY_REALTIME.name, dashboard.fleet_performance),
    Panel("regions_latest", BY_REGION.name, dashboard.regions_latest),
    Panel("gift_types_latest", BY_GIFT_TYPE.name, dashboard.gift_types_latest),
    Panel("top_cities", TOP_CITIES.name, dashboard.top_cities),
    Panel("activity_feed", pipeline.SILVER, dashboard.activity_feed),
    Panel("duration_histogram", pipeline.SILVER, dashboard.duration_histogram, recent=True),
    Panel("weather_impact", pipeline.SILVER, dashboard.weather_impact, recent=True),
    Panel("geo_heatmap", pipeline.SILVER, dashboard.geo_heatmap, recent=True),
    Panel("status_breakdown", pipeline.SILVER, dashboard.status_breakdown, recent=True),
]

REPORT = "panel string, source_table string, row_count bigint, _as_of bigint"


def panel_rows(panel: Panel, source: DataFrame, newest: int | None) -> DataFrame:
    """A panel's result from its stored table, whose newest time is ``newest`` (epoch microseconds)."""
    if panel.recent:
        return panel.query(source, newest) if newest is not None else panel.query(source.limit(0))
    return panel.query(source)


def refresh_dashboard(
    spark: SparkSession, layers: pipeline.Layout, target: pipeline.Layout, panels: list[Panel] | None = None
) -> DataFrame:
    """Write every panel's rows to its table in ``target`` and report on them.

    ``layers`` and ``target`` name catalog and schema of the tables read and written; both may
    be the same.  One row per panel: its name, the table that it comes from, its number of rows, and
    ``data_as_of``, the newest window start (for silver, event time) in that table, NULL if it is empty.
    """
    configure(spark)
    ensure_schema(spark, target.schema, "Dashboard panels", target.catalog)
    panels = PANELS if panels is None else panels
    newest, report = {}, []
    for panel in panels:
        source = pipeline.read_layer(spark, layers, panel.source)
        if panel.source not in newest:
            newest[panel.source] = latest_micros(source, EVENT_TIME if panel.source == pipeline.SILVER else "window_start")
        rows = panel_rows(panel, source, newest[panel.source])
        written = overwrite_table(
            rows, target.table(panel.name), target.path(panel.name), "Rows of a dashboard panel", {"quality": "dashboard"}
        )
        report.append((panel.name, panel.source, written.count(), newest[panel.source]))
    done = spark.createDataFrame(report, REPORT)
    return done.select("panel", "source_table", "row_count", F.timestamp_micros("_as_of").alias("data_as_of"))


def refresh_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all layers of the delivery log, then refresh the fourteen panels from the stored tables."""
    layout = pipeline.new_layout(spark, "dashboard", catalog="spark_catalog")
    pipeline.run_all_layers(spark, folder, layout, name_pattern=EVENTS_FILE)
    return refresh_dashboard(spark, layout, layout)
