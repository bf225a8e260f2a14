"""Data quality of a running stream: every row is kept, and broken rules are counted per commit hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numeric import percent_of
from ..operators.enrich import enrich
from ..operators.quality import RULE_NAMES, delivery_rules, failed_rule_names
from ..schema import SILVER_COLUMNS
from ..session import configure
from ..sources.tables import ddl_columns
from .batches import define_batch_table, start_batches, write_batch
from .pipeline import AVAILABLE_NOW, Layout

CHECKED = "checked_deliveries"
METRICS = "quality_metrics"


def checked_rows(raw: DataFrame) -> DataFrame:
    """Every row, enriched as in silver, with its commit time and the names of the rules that it breaks."""
    enriched = enrich(raw)
    failed = failed_rule_names(delivery_rules(F.col("delivery_timestamp")))
    return enriched.select(*SILVER_COLUMNS, "committed_at", failed.alias("failed_rules"))


def rule_counts(checked: DataFrame) -> DataFrame:
    """(commit_hour, rule, passed, failed): a row for every rule of each hour that has rows."""
    broken = [F.count_if(F.array_contains("failed_rules", rule)).alias(rule) for rule in RULE_NAMES]
    hours = checked.groupBy(F.date_trunc("hour", "committed_at").alias("commit_hour")).agg(F.count(F.lit(1)).alias("_rows"), *broken)
    long = hours.unpivot(["commit_hour", "_rows"], RULE_NAMES, "rule", "failed")
    return long.select("commit_hour", "rule", (F.col("_rows") - F.col("failed")).alias("passed"), "failed")


def start_quality_watch(spark: SparkSession, raw: DataFrame, layout: Layout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream raw rows into the table of checked rows, and each micro-batch's counts into that of metrics.

    The counts are taken from the rows as written, so the two tables always agree.
    """
    configure(spark)
    rows = checked_rows(raw)
    define_batch_table(spark, layout, CHECKED, ddl_columns(rows.schema), "Every delivery event with the rules that it breaks", "silver")
    define_batch_table(
        spark, layout, METRICS, "commit_hour timestamp, rule string, passed bigint, failed bigint",
        "Rows that keep and break each rule, by commit hour and micro-batch", "gold",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = write_batch(batch, layout, CHECKED, batch_id)
        write_batch(rule_counts(written.select("committed_at", "failed_rules")), layout, METRICS, batch_id)

    return start_batches(rows, layout, CHECKED, handle, trigger)


def hourly_quality(metrics: DataFrame) -> DataFrame:
    """Rows that keep and break each rule in every commit hour, and the pass rate, from the table of metrics."""
    totals = metrics.groupBy("commit_hour", "rule").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    return totals.withColumn("pass_rate_pct", percent_of(F.col("passed"), F.col("passed") + F.col("failed")))
