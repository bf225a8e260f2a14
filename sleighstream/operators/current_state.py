"""A stored table with the current state of every delivery, kept up to date by merging reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import write_version
from .rollups import EVENT_TIME
from .stops import STOP, current_reports, newer

STATE_VALUES = ["delivery_id", "status", "num_gifts", "city"]


def merged(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The state after taking in ``changes``; both have the columns of ``current_reports``.

    ``change`` says what that did to each delivery: ``inserted``, ``updated`` if a newer report
    replaced its current one, else ``unchanged``.  Older reports and ones merged before never
    replace anything, so merging the same changes again alters no column but ``change``.
    """
    columns = [*STATE_VALUES, EVENT_TIME, "committed_at"]
    if state is None:
        return changes.select(*STOP, *columns, "commits", F.lit("inserted").alias("change"))
    changes = cut_lineage(changes)  # read twice
    renamed = changes.select(*STOP, F.struct(*columns).alias("_new"), newer().alias("_order"), F.col("commits").alias("_commits"))
    joined = state.join(renamed, STOP, "left")  # the state stays in its buckets
    newest = F.coalesce(F.col("_order") > newer(), F.lit(False))
    kept = joined.select(
        *STOP,
        *[F.when(newest, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in columns],
        F.array_union("commits", F.coalesce("_commits", F.array().cast("array<timestamp>"))).alias("commits"),
        F.when(newest, "updated").otherwise("unchanged").alias("change"),
    )
    added = changes.join(state.select(*STOP), STOP, "left_anti").withColumn("change", F.lit("inserted"))
    return kept.unionByName(added.select(*kept.columns))


def merge_deliveries(
    spark: SparkSession, valid: DataFrame, table: str, path: str, buckets: int | None = None
) -> DataFrame:
    """Merge valid report rows into the stored state ``table``, which is made if it is missing.

    The new version is written to ``path``, a new folder, and replaces the old one in a single
    step.  ``buckets`` counts when the table is made; by default there are as many as the session's
    shuffle partitions, so that grouped reports lie in buckets already.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    state = spark.table(table) if spark.catalog.tableExists(table.replace("`", "")) else None
    changes = current_reports(valid, STATE_VALUES)
    comment = "Current state of every delivery"
    return write_version(merged(state, changes), table, path, STOP, buckets, comment)
