"""A silver table that holds every stop report once, however often and late it is sent.

The table itself remembers what has been seen, so nothing expires and no report is ever taken for late.
Copies have the same event time, so a micro-batch is only compared with stored rows of its own dates;
files of other dates are skipped by their statistics.  Source columns are compared and moved, and
the silver columns are derived from what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.enrich import enrich, validated
from ..schema import SILVER_COLUMNS, SOURCE_SCHEMA
from ..session import configure
from ..sources.tables import ddl_columns
from .batches import define_batch_table, start_batches, write_batch
from .pipeline import AVAILABLE_NOW, Layout

REPORTS = "distinct_reports"


def report_key() -> Column:
    """128 bits of a digest of all source columns but the commit time; NULLs equal each other, and so do 0.0 and -0.0."""
    values = [
        (F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name)).alias(f.name)
        for f in SOURCE_SCHEMA.fields if f.name != "committed_at"
    ]
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)), 1, 16)


def start_distinct_reports(spark: SparkSession, raw: DataFrame, layout: Layout, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Stream valid rows of the source log into the table of distinct reports."""
    configure(spark)
    columns = ["route_id", "stop_index", *SILVER_COLUMNS, "report_digest"]
    table = enrich(raw).withColumn("report_digest", report_key()).select(*columns)
    define_batch_table(spark, layout, REPORTS, ddl_columns(table.schema), "Every valid stop report once", "silver")
    compared = [f.name for f in SOURCE_SCHEMA.fields if f.name != "committed_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = validated(batch)
        dates = valid.agg(F.min("delivery_date").alias("first"), F.max("delivery_date").alias("last")).first()
        if dates["first"] is None:
            return
        stored = batch.sparkSession.table(layout.table(REPORTS)).where(F.col("delivery_date").between(dates["first"], dates["last"]))
        stored = stored.where(F.col("batch_id") != batch_id)  # a repeated batch must not meet its own rows
        # Moved before copies are dropped: few rows have any, so tasks would sort all theirs in vain.
        moved = valid.select(*compared, report_key().alias("report_digest")).repartition("report_digest")
        fresh = moved.dropDuplicates(["report_digest"]).join(stored.select("report_digest"), "report_digest", "left_anti")
        write_batch(enrich(fresh).select(*columns).sortWithinPartitions("delivery_date"), layout, REPORTS, batch_id)

    return start_batches(raw, layout, REPORTS, handle, trigger)
