"""Health and monitoring queries: table sizes, spot checks, all-time totals,
ingest rate and gold freshness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import half_up, percent_of
from ..functions.timecols import as_timedelta, latest_micros
from ..operators.rollups import EVENT_TIME, GOLD_TABLES, WATERMARK_DELAY, GoldTable, closed_windows, exact_sum
from ..schema import SOURCE_COLUMNS
from ..session import cut_lineage
from . import common
from .dashboard import Moment, recent
from .layer_sql import SILVER_SQL, r

DELIVERY_TABLES = ["delivery_events", "delivery_backlog", "city_directory"]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its row count (each counted by its own aggregate)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def schema_table_counts(spark, schema: str) -> DataFrame:
    """Each table of a catalog schema with its row count."""
    names = sorted(t.name for t in spark.catalog.listTables(schema))
    return row_counts({n: spark.table(f"`{schema}`.`{n}`") for n in names})


def layer_sample(df: DataFrame, time_col: str, k: int = 20) -> DataFrame:
    """The ``k`` newest rows of a layer by one time column (a bounded top-k)."""
    return df.orderBy(F.desc(time_col)).limit(k)


def preview(df: DataFrame, k: int = 20) -> DataFrame:
    """Any ``k`` rows, for a quick look; which rows is not defined."""
    return df.limit(k)


def latest_layer_rows(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest raw rows by their raw time text, compared byte-wise."""
    return (
        raw.filter(F.col("timestamp").isNotNull())
        .orderBy(F.desc("timestamp"), F.desc("committed_at"), F.asc_nulls_last("delivery_id"))
        .limit(k)
        .select(*SOURCE_COLUMNS)
    )


def status_counts(silver: DataFrame) -> DataFrame:
    """All-time validated deliveries per status."""
    return silver.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def overall_stats(silver: DataFrame) -> DataFrame:
    """All-time totals over validated deliveries (one row, also on empty input)."""
    n = F.count(F.lit(1))
    return silver.agg(
        n.alias("total_deliveries"),
        F.sum("num_gifts").cast("long").alias("total_gifts"),
        half_up(F.avg("delivery_time_seconds"), 2).alias("avg_delivery_time"),
        half_up(exact_sum("distance_from_previous_km"), 2).alias("total_distance"),
        F.count_distinct("region").alias("regions_visited"),
        F.count_distinct("country").alias("countries_visited"),
        F.count_distinct("city").alias("cities_visited"),
        half_up(percent_of(F.count_if(F.col("status") == "delivered"), n), 2).alias(
            "success_rate_pct"
        ),
    )


def ingest_rate(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Events and gifts per event-time minute over the last five minutes, newest first."""
    minute = F.date_format("delivery_timestamp", "yyyy-MM-dd HH:mm")
    return (
        recent(silver, "5 minutes", now)
        .groupBy(minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("events_per_minute"),
            F.sum("num_gifts").cast("long").alias("gifts_per_minute"),
        )
        .orderBy(F.desc("minute"))
    )


def gold_freshness_one_pass(
    silver: DataFrame, tables: list[GoldTable] = GOLD_TABLES, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Newest closed window and row count of every gold table, from one scan of silver.

    Each gold table's rows are the (window, keys) groups with rows whose
    window has closed.  Silver is read once and reduced to the smallest
    windows; all tables' groups then come out of one grouping-sets
    aggregation over those.  The sizes must be multiples of the smallest.
    """
    sizes = sorted({t.size for t in tables}, key=lambda z: as_timedelta(z))
    window_col = {size: f"_w{i}" for i, size in enumerate(sizes)}
    keys = sorted({k for t in tables for k in t.keys})
    columns = [window_col[z] for z in sizes] + keys
    def window_start(size: str):
        # Epoch-aligned start of the half-open window holding the event time.
        step = int(as_timedelta(size).total_seconds() * 1_000_000)
        micros = F.unix_micros(EVENT_TIME)
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))

    # First one row per smallest window and keys, so that few rows are expanded.
    first = silver.groupBy(*keys, window_start(sizes[0]).alias("_first")).agg(F.max(EVENT_TIME).alias(EVENT_TIME))
    rows = first.select(EVENT_TIME, *keys, *[window_start(z).alias(window_col[z]) for z in sizes])
    sets = [[window_col[t.size], *t.keys] for t in tables]
    groups = cut_lineage(
        rows.groupingSets(sets, *columns).agg(F.grouping_id(*columns).alias("_gid"), F.max(EVENT_TIME).alias("_newest"))
    )

    def gid(table: GoldTable) -> int:
        used = {window_col[table.size], *table.keys}
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in used)

    start = None
    end = None
    name = None
    for t in tables:
        is_t = F.col("_gid") == gid(t)
        w = F.col(window_col[t.size])
        span = F.make_dt_interval(secs=F.lit(as_timedelta(t.size).total_seconds()))
        start = (F.when if start is None else start.when)(is_t, w)
        end = (F.when if end is None else end.when)(is_t, w + span)
        name = (F.when if name is None else name.when)(is_t, F.lit(t.name))
    named = groups.select(name.alias("table_name"), start.alias("window_start"), end.alias("window_end"))
    closed = (
        closed_windows(named, latest_micros(groups, "_newest"), delay)
        .groupBy("table_name")
        .agg(F.max("window_start").alias("latest_window"), F.count(F.lit(1)).alias("record_count"))
    )
    names = silver.sparkSession.createDataFrame([(t.name,) for t in tables], "table_name string")
    return names.join(closed, "table_name", "left").select(
        "table_name", "latest_window", F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count")
    )


def gold_freshness(golds: dict[str, DataFrame]) -> DataFrame:
    """Newest window start and row count of each gold table."""
    parts = [
        df.agg(
            F.max("window_start").alias("latest_window"),
            F.count(F.lit(1)).cast("long").alias("record_count"),
        ).select(F.lit(name).alias("table_name"), "latest_window", "record_count")
        for name, df in golds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# --- jobs -------------------------------------------------------------------


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each delivery table: the main log, the backlog and the city directory."""
    return row_counts({t: common.source(spark, folder, t) for t in DELIVERY_TABLES})


def latest_layer_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` newest raw rows by their raw time text, compared byte-wise."""
    return latest_layer_rows(common.source(spark, folder))


def status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time validated deliveries per status."""
    return status_counts(common.silver(spark, folder))


def overall_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals over validated deliveries (one row, also on empty input)."""
    return overall_stats(common.silver(spark, folder))


def ingest_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events and gifts per event-time minute over the last five minutes, newest first."""
    return ingest_rate(common.silver(spark, folder))


def gold_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the five gold tables a finished stream over the log would hold."""
    return gold_freshness_one_pass(common.silver(spark, folder))


# --- DuckDB statements of the same queries (tests) ---------------------------

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in DELIVERY_TABLES
)

LATEST_LAYER_ROWS_SQL = """
SELECT * REPLACE (CAST(committed_at AS TIMESTAMP) AS committed_at)
FROM delivery_events WHERE "timestamp" IS NOT NULL
ORDER BY "timestamp" COLLATE "C" DESC, committed_at DESC, delivery_id NULLS LAST LIMIT 20
"""

STATUS_COUNTS_SQL = f"SELECT status, count(*) AS count FROM ({SILVER_SQL}) GROUP BY status"

OVERALL_STATS_SQL = f"""
SELECT count(*) AS total_deliveries, CAST(sum(num_gifts) AS BIGINT) AS total_gifts,
  {r('avg(delivery_time_seconds)', 2)} AS avg_delivery_time,
  {r('CAST(sum(CAST(distance_from_previous_km AS DECIMAL(38,12))) AS DOUBLE)', 2)} AS total_distance,
  count(DISTINCT region) AS regions_visited, count(DISTINCT country) AS countries_visited,
  count(DISTINCT city) AS cities_visited,
  {r("count(*) FILTER (WHERE status = 'delivered') * 100.0 / NULLIF(count(*), 0)", 2)} AS success_rate_pct
FROM ({SILVER_SQL})
"""

INGEST_RATE_SQL = f"""
WITH silver AS ({SILVER_SQL}),
kept AS (SELECT * FROM silver WHERE delivery_timestamp >= (SELECT max(delivery_timestamp) FROM silver) - INTERVAL '5 minutes')
SELECT strftime(delivery_timestamp, '%Y-%m-%d %H:%M') AS minute, count(*) AS events_per_minute,
  CAST(sum(num_gifts) AS BIGINT) AS gifts_per_minute
FROM kept GROUP BY 1 ORDER BY minute DESC
"""
