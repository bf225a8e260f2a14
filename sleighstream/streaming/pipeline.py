"""The layered streaming pipeline: source log -> bronze -> silver -> five gold tables.

Every layer is its own streaming query writing an external Parquet table
(with a comment and a ``quality`` property) through its own checkpoint, so a
restart resumes where the previous run stopped without writing a row twice.
Bronze is partitioned by ingestion date and silver by event date; gold tables
are watermarked windowed aggregations in append mode, so each window is
written once, after it has closed.

``run_all_layers`` runs the layers to completion in order (bronze, then
silver, then the five gold tables together) with ``availableNow`` triggers;
``start_all_layers`` starts them always-on with a processing-time trigger.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.enrich import bronze, refine
from ..operators.rollups import GOLD_TABLES, GoldTable, gold
from ..plans.health import row_counts
from ..schema import BRONZE_COLUMNS, SILVER_COLUMNS
from ..session import configure, run_dir
from ..sources.log import stream_path
from ..sources.tables import define_table, ensure_schema

BRONZE = "bronze_deliveries"
SILVER = "silver_deliveries"
LAYER_TABLES = [BRONZE, SILVER] + [t.name for t in GOLD_TABLES]

# Table comment, quality property and partition columns of each layer.
TABLE_INFO = {
    BRONZE: ("Raw delivery events as landed, stamped with ingestion time", "bronze", ["ingestion_date"]),
    SILVER: ("Validated delivery events enriched with time, status, speed and weather", "silver", ["delivery_date"]),
    "gold_delivery_summary_realtime": ("Delivery totals per one-minute window", "gold", None),
    "gold_delivery_by_region": ("Delivery totals per five-minute window and region", "gold", None),
    "gold_delivery_by_gift_type": ("Delivery totals per five-minute window and gift type", "gold", None),
    "gold_overall_progress": ("Overall delivery progress per ten-minute window", "gold", None),
    "gold_top_cities": ("Delivery totals per fifteen-minute window and city", "gold", None),
}

AVAILABLE_NOW = "available_now"

# Files per micro-batch of the stateless layers (bronze, silver).  A large
# backlog is then taken in bounded batches, which keeps each batch's offset
# entry and task count bounded; results do not change, as these layers keep
# no state.  Gold reads all new silver files per batch.
STATELESS_FILES_PER_TRIGGER = 10_000


# State stores of a gold table.  They get rows that every task has already rolled
# up by window and key, and each costs an open, a commit and files in every micro-batch.
STATE_STORES = 8


@dataclass(frozen=True)
class Layout:
    """Where a pipeline keeps its tables: a schema, in a catalog if one is named, and a base folder.

    Table data lives in ``<base>/tables/<name>`` and streaming checkpoints in
    ``<base>/checkpoints/<name>``, one per table.
    """

    base: str
    schema: str
    catalog: str | None = None

    @property
    def namespace(self) -> str:
        return f"`{self.catalog}`.`{self.schema}`" if self.catalog else f"`{self.schema}`"

    def table(self, name: str) -> str:
        return f"{self.namespace}.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.base}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"

    def query_name(self, name: str) -> str:
        return f"{self.schema}__{name}"


def new_layout(
    spark: SparkSession, label: str = "deliveries", schema: str | None = None, catalog: str | None = None
) -> Layout:
    """A layout in a fresh folder below the working folder (new tables, new checkpoints)."""
    base = run_dir(spark, label)
    safe = re.sub(r"[^0-9A-Za-z_]", "_", label)
    return Layout(base, schema or f"{safe}_{uuid.uuid4().hex[:10]}", catalog)


@contextmanager
def _shuffle_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Streams started within have at most so many shuffle partitions, and so state stores."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if most:
        spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _write_stream(
    df: DataFrame,
    layout: Layout,
    name: str,
    trigger: str,
    replace: bool = False,
    output_mode: str = "append",
    state_stores: int | None = None,
) -> StreamingQuery:
    spark = df.sparkSession
    comment, quality, partition_by = TABLE_INFO[name]
    ensure_schema(spark, layout.schema, catalog=layout.catalog)
    define_table(
        spark,
        layout.table(name),
        df.schema,
        layout.path(name),
        comment,
        {"quality": quality},
        partition_by,
        replace=replace,
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", layout.checkpoint(name))
        .queryName(layout.query_name(name))
    )
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    if output_mode == "complete":
        # Complete mode re-emits every window each batch; the table is replaced
        # by each batch's result instead of appended to.
        target = layout.table(name)
        writer = writer.foreachBatch(
            lambda batch, _epoch: batch.write.mode("overwrite").insertInto(target, overwrite=True)
        )
        with _shuffle_partitions(spark, state_stores):
            return writer.start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _shuffle_partitions(spark, state_stores):
        return writer.toTable(layout.table(name))


def start_bronze(
    spark: SparkSession,
    source: str,
    layout: Layout,
    trigger: str = AVAILABLE_NOW,
    name_pattern: str | None = None,
    max_files_per_trigger: int | None = STATELESS_FILES_PER_TRIGGER,
    replace: bool = False,
    only: Column | None = None,
) -> StreamingQuery:
    """Land every new source file, row for row, into the bronze table; with ``only`` just the rows for which it is TRUE."""
    configure(spark)
    raw = stream_path(spark, source, name_pattern=name_pattern, max_files_per_trigger=max_files_per_trigger)
    raw = raw if only is None else raw.where(only)
    return _write_stream(bronze(raw), layout, BRONZE, trigger, replace)


def start_silver(
    spark: SparkSession,
    layout: Layout,
    trigger: str = AVAILABLE_NOW,
    replace: bool = False,
    max_files_per_trigger: int | None = STATELESS_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Validate and enrich new bronze rows into the silver table."""
    configure(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    bronze_rows = reader.table(layout.table(BRONZE))
    return _write_stream(refine(bronze_rows), layout, SILVER, trigger, replace)


def start_gold(
    spark: SparkSession,
    layout: Layout,
    table: GoldTable,
    trigger: str = AVAILABLE_NOW,
    silver: DataFrame | None = None,
    replace: bool = False,
    output_mode: str = "append",
    state_stores: int = STATE_STORES,
) -> StreamingQuery:
    """Roll new silver rows into a gold table (5-minute watermark).

    In ``append`` mode (the default) each window is written once, after it
    closes.  ``complete`` mode rewrites the whole table every micro-batch,
    open windows included; its state is never evicted, so it suits short
    runs only.  ``silver`` may pass another streaming silver DataFrame; by
    default the silver table is streamed.  A table keeps the number of
    ``state_stores`` that its first run had.
    """
    configure(spark)
    rows = silver if silver is not None else spark.readStream.table(layout.table(SILVER))
    return _write_stream(gold(rows, table), layout, table.name, trigger, replace, output_mode, state_stores)


def start_gold_from_source(
    spark: SparkSession,
    source: str,
    layout: Layout,
    table: GoldTable,
    trigger: str = AVAILABLE_NOW,
    name_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One streaming query from the source log straight to a gold table.

    Validation and enrichment are stateless and fuse into the aggregation's
    input stage, so no intermediate table is written.
    """
    configure(spark)
    raw = stream_path(spark, source, name_pattern=name_pattern, max_files_per_trigger=max_files_per_trigger)
    return start_gold(spark, layout, table, trigger, silver=refine(bronze(raw)))


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for run-to-completion queries, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_bronze_silver(
    spark: SparkSession, source: str, layout: Layout, name_pattern: str | None = None
) -> None:
    """Bring bronze, then silver, up to date with the source and stop."""
    run_to_completion([start_bronze(spark, source, layout, name_pattern=name_pattern)])
    run_to_completion([start_silver(spark, layout)])


def run_all_layers(
    spark: SparkSession,
    source: str,
    layout: Layout,
    name_pattern: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run bronze, silver and the five gold tables to completion; return row counts.

    Each layer finishes before the next starts, so gold reads all of silver in
    one micro-batch and no row is late.  Windows still open at the end of the
    input stay in the gold queries' state and are written by a later run.
    """
    run_to_completion([start_bronze(spark, source, layout, name_pattern=name_pattern, replace=replace)])
    run_to_completion([start_silver(spark, layout, replace=replace)])
    run_to_completion([start_gold(spark, layout, t, replace=replace) for t in GOLD_TABLES])
    return layer_counts(spark, layout)


def rebuild_all_layers(
    spark: SparkSession, source: str, schema: str, label: str = "rebuild", name_pattern: str | None = None
) -> tuple[Layout, DataFrame]:
    """Full refresh: recreate all seven tables of ``schema`` from the whole source log.

    New table and checkpoint folders are taken, so nothing from earlier runs
    survives; the old folders are left where they are.
    """
    layout = Layout(run_dir(spark, label), schema)
    return layout, run_all_layers(spark, source, layout, name_pattern=name_pattern, replace=True)


def start_all_layers(
    spark: SparkSession,
    source: str,
    layout: Layout,
    trigger: str = "10 seconds",
    name_pattern: str | None = None,
) -> list[StreamingQuery]:
    """Start the seven layer queries always-on; the caller stops them."""
    queries = [start_bronze(spark, source, layout, trigger, name_pattern=name_pattern)]
    queries.append(start_silver(spark, layout, trigger))
    queries.extend(start_gold(spark, layout, t, trigger) for t in GOLD_TABLES)
    return queries


def read_layer(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """A layer table with its columns in layer order (partition columns sit last in the catalog)."""
    table = spark.table(layout.table(name))
    if name == SILVER:
        return table.select(*SILVER_COLUMNS)
    if name == BRONZE:
        return table.select(*BRONZE_COLUMNS)
    return table


def layer_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count of each of the seven layer tables."""
    return row_counts({name: spark.table(layout.table(name)) for name in LAYER_TABLES})
