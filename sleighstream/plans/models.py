"""Prediction, forecasting, anomaly and route-planning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import bronze, refine, validated
from ..sources.log import stream_path
from ..streaming import pipeline
from ..streaming.alerts import ALERTS, start_delay_alerts
from ..operators.models import delay_risk_model, forecast_gift_demand, score_delay_risk
from ..operators.routes import optimize_route_order
from . import common

STOP_KEYS = ["route_id", "stop_index", "committed_at"]


def delay_risk_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the main table's validated stops; score each distinct backlog stop."""
    train = validated(common.source(spark, folder, "delivery_events"))
    model = delay_risk_model(train)
    later = validated(common.source(spark, folder, "delivery_backlog")).dropDuplicates(STOP_KEYS)
    return score_delay_risk(model, later, STOP_KEYS)


def gift_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts per region for the next hour, in fifteen-minute windows."""
    return forecast_gift_demand(common.silver(spark, folder), group="region")


def delay_anomaly_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute regional windows with improbably many delays, flagged as they close.

    Streams the source log through validation into watermarked per-region
    window counts and scores each closed window against the windows closed
    before it (see ``streaming.alerts``).
    """
    layout = pipeline.new_layout(spark, "alerts")
    raw = stream_path(spark, folder, name_pattern="delivery_events.parquet")
    query = start_delay_alerts(spark, layout, refine(bronze(raw)))
    pipeline.run_to_completion([query])
    return spark.table(layout.table(ALERTS)).drop("batch_id")


def route_optimization_job(spark: SparkSession, folder: str) -> DataFrame:
    """A shorter stop order for every route of the main table."""
    return optimize_route_order(
        common.source(spark, folder, "delivery_events"),
        common.source(spark, folder, "city_directory"),
    )
