"""Jobs that build the layer tables with Structured Streaming and report on them.

Each job takes a fresh layout (catalog schema, table and checkpoint folders
below the session's working folder), so runs never share checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rollups import (
    BY_GIFT_TYPE,
    BY_REGION,
    OVERALL_PROGRESS,
    SUMMARY_REALTIME,
    TOP_CITIES,
    GoldTable,
)
from ..session import configure, run_dir
from ..sources.log import read_table
from ..sources.tables import cluster_table
from ..streaming import pipeline
from ..streaming.monitor import layer_health, stream_progress
from ..streaming.regions import run_regional_pipelines

EVENTS_FILE = "delivery_events.parquet"
WHOLE_LOG_FILES = "delivery_{events,backlog}.parquet"

# Names of the layers in health reports, in pipeline order.
HEALTH_LAYER_NAMES = {
    pipeline.BRONZE: "Bronze",
    pipeline.SILVER: "Silver",
    "gold_delivery_summary_realtime": "Gold - Summary",
    "gold_delivery_by_region": "Gold - Region",
    "gold_delivery_by_gift_type": "Gold - Gift Type",
    "gold_overall_progress": "Gold - Progress",
    "gold_top_cities": "Gold - Cities",
}


def ingest_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the source log into bronze with a streaming query and return the table."""
    layout = pipeline.new_layout(spark, "bronze")
    pipeline.run_to_completion([pipeline.start_bronze(spark, folder, layout, name_pattern=EVENTS_FILE)])
    return pipeline.read_layer(spark, layout, pipeline.BRONZE)


def refine_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream source -> bronze -> silver and return the silver table."""
    layout = pipeline.new_layout(spark, "silver")
    pipeline.run_bronze_silver(spark, folder, layout, name_pattern=EVENTS_FILE)
    return pipeline.read_layer(spark, layout, pipeline.SILVER)


def _gold_job(spark: SparkSession, folder: str, table: GoldTable) -> DataFrame:
    """Stream the log through validation into one gold table, run to completion, return it."""
    layout = pipeline.new_layout(spark, "gold")
    query = pipeline.start_gold_from_source(spark, folder, layout, table, name_pattern=EVENTS_FILE)
    pipeline.run_to_completion([query])
    return spark.table(layout.table(table.name))


def gold_summary_realtime_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute delivery summary, written by a watermarked append-mode stream."""
    return _gold_job(spark, folder, SUMMARY_REALTIME)


def gold_delivery_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute totals per region, written by a watermarked append-mode stream."""
    return _gold_job(spark, folder, BY_REGION)


def gold_delivery_by_gift_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute totals per gift type, written by a watermarked append-mode stream."""
    return _gold_job(spark, folder, BY_GIFT_TYPE)


def gold_overall_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute overall progress, written by a watermarked append-mode stream."""
    return _gold_job(spark, folder, OVERALL_PROGRESS)


def gold_top_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen-minute totals per city, written by a watermarked append-mode stream."""
    return _gold_job(spark, folder, TOP_CITIES)


def run_all_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """All seven layers as one run-to-completion job; row count per table."""
    layout = pipeline.new_layout(spark, "layers")
    return pipeline.run_all_layers(spark, folder, layout, name_pattern=EVENTS_FILE)


def run_regional_pipelines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All seven layers of every region that the log names, apart from each other; row count per region and table."""
    configure(spark)
    named = read_table(spark, folder, "delivery_events").select("region").distinct().collect()  # a row for each region
    regions = sorted(r["region"] for r in named if r["region"] is not None)
    return run_regional_pipelines(spark, folder, pipeline.new_layout(spark, "regions"), regions, EVENTS_FILE)


def rebuild_all_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the whole log (main table and backlog) into new locations."""
    configure(spark)
    schema = pipeline.new_layout(spark, "rebuild").schema
    _layout, counts = pipeline.rebuild_all_layers(spark, folder, schema, name_pattern=WHOLE_LOG_FILES)
    return counts


def layer_health_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all layers, then check the source and each layer table."""
    layout = pipeline.new_layout(spark, "health")
    pipeline.run_all_layers(spark, folder, layout, name_pattern=EVENTS_FILE)
    layers = {"Source": lambda: read_table(spark, folder, "delivery_events")}
    for table, label in HEALTH_LAYER_NAMES.items():
        layers[label] = lambda t=table: spark.table(layout.table(t))
    return layer_health(spark, layers)


def cluster_silver_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver by streaming, then rewrite a copy clustered by event time and region."""
    layout = pipeline.new_layout(spark, "cluster")
    pipeline.run_bronze_silver(spark, folder, layout, name_pattern=EVENTS_FILE)
    target = f"{run_dir(spark, 'clustered')}/silver_deliveries"
    silver = pipeline.read_layer(spark, layout, pipeline.SILVER)
    cluster_table(silver, ["delivery_timestamp", "region"], target)
    return spark.read.parquet(target).select(*silver.columns)


def stream_progress_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start the layer streams always-on, let them take in the log, and report on them."""
    layout = pipeline.new_layout(spark, "live")
    queries = pipeline.start_all_layers(spark, folder, layout, "2 seconds", name_pattern=EVENTS_FILE)
    try:
        for q in queries:
            q.processAllAvailable()
        report = stream_progress(spark, name_prefix=layout.schema)
        report = spark.createDataFrame(report.collect(), report.schema)
    finally:
        for q in queries:
            q.stop()
    return report.withColumn("reported_at", F.current_timestamp())
