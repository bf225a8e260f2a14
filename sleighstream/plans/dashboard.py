"""Operations dashboard: headline KPIs, trends, leaderboards, histograms and maps.

Each query is a function of the gold or silver DataFrame it reads, plus a
``*_job(spark, folder)`` that builds those layers from the source log.  Clock
based queries take ``now``; by default it is the newest validated event time,
so results are repeatable on a finished log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import half_up, percent_of
from ..functions.text import bucketize, label_ordinal, with_unit
from ..functions.timecols import latest_micros, to_micros, trailing
from ..operators.relational import latest_window, share_of_total, top_k
from ..operators.rollups import BY_GIFT_TYPE, BY_REGION, OVERALL_PROGRESS, SUMMARY_REALTIME, TOP_CITIES
from . import common
from .layer_sql import (
    BY_GIFT_TYPE_SQL,
    BY_REGION_SQL,
    OVERALL_PROGRESS_SQL,
    SILVER_SQL,
    SUMMARY_REALTIME_SQL,
    TOP_CITIES_SQL,
    r,
)

Moment = dt.datetime | str | int | None

# Duration histogram: upper-exclusive bucket edges in seconds and their labels.
DURATION_EDGES = [30, 45, 60, 90, 120]
DURATION_LABELS = ["0-30 sec", "30-45 sec", "45-60 sec", "60-90 sec", "90-120 sec", "120+ sec"]


def resolve_now(silver: DataFrame, now: Moment) -> int | None:
    """``now`` as epoch microseconds; by default the newest silver event time."""
    return latest_micros(silver) if now is None else to_micros(now)


def recent(silver: DataFrame, span: str, now: Moment = None) -> DataFrame:
    """Silver rows with event time at or after ``now - span`` (no upper bound)."""
    moment = resolve_now(silver, now)
    if moment is None:
        return silver.filter(F.lit(False))
    return trailing(silver, span, moment)


def newest_row(gold: DataFrame) -> DataFrame:
    return gold.orderBy(F.desc("window_start")).limit(1)


# --- queries on gold tables -------------------------------------------------


def progress_kpis(g4: DataFrame) -> DataFrame:
    """Headline KPIs of the newest ten-minute progress window."""
    return newest_row(g4).select(
        "window_start",
        F.col("period_deliveries").alias("total_deliveries"),
        F.col("period_gifts").alias("total_gifts"),
        F.col("period_successful").alias("successful_deliveries"),
        F.col("period_delayed").alias("delayed_deliveries"),
        half_up("success_rate_percentage", 2).alias("success_rate_pct"),
        half_up("delay_rate_percentage", 2).alias("delay_rate_pct"),
        half_up("avg_time_to_delivery_minutes", 2).alias("avg_delivery_time_mins"),
        half_up("period_distance_km", 2).alias("total_distance_km"),
        half_up("avg_reindeer_speed", 2).alias("avg_speed_kmh"),
        half_up(F.col("avg_magic_level") * 100, 2).alias("magic_level_pct"),
    )


def completion_trend(g1: DataFrame, windows: int = 60) -> DataFrame:
    """Completion rate and status counts of the newest one-minute windows, newest first."""
    return (
        g1.orderBy(F.desc("window_start"))
        .limit(windows)
        .select(
            "window_start",
            half_up("completion_percentage", 2).alias("completion_pct"),
            "total_deliveries",
            "successful_deliveries",
            "delayed_deliveries",
        )
    )


def regions_latest(g2: DataFrame) -> DataFrame:
    """Regions of the newest five-minute window, busiest first."""
    return (
        latest_window(g2)
        .select(
            "region",
            "total_deliveries",
            "total_gifts",
            "successful_deliveries",
            half_up("success_rate_percentage", 2).alias("success_rate_pct"),
            "countries_in_region",
            "cities_visited",
            half_up("avg_delivery_time", 2).alias("avg_delivery_time_sec"),
        )
        .orderBy(F.desc("total_deliveries"), F.asc("region"))
    )


def gift_types_latest(g3: DataFrame) -> DataFrame:
    """Gift types of the newest five-minute window, busiest first."""
    return (
        latest_window(g3)
        .select(
            "gift_type",
            "total_deliveries",
            "total_gifts",
            half_up("avg_delivery_time", 2).alias("avg_delivery_time_sec"),
            half_up("avg_adjusted_delivery_time", 2).alias("avg_adjusted_time_sec"),
            half_up("success_rate_percentage", 2).alias("success_rate_pct"),
        )
        .orderBy(F.desc("total_deliveries"), F.asc("gift_type"))
    )


def top_cities(g5: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest cities of the newest fifteen-minute window (ties by name)."""
    busiest = [F.desc("total_deliveries"), F.asc("city"), F.asc("country"), F.asc("region")]
    return (
        top_k(latest_window(g5), busiest, k)
        .select(
            "city",
            "country",
            "region",
            "total_deliveries",
            "total_gifts",
            "successful_deliveries",
            half_up("avg_delivery_time", 2).alias("avg_delivery_time_sec"),
        )
    )


def distance_trend(g1: DataFrame, windows: int = 100, newest: bool = False) -> DataFrame:
    """Per-window distance, deliveries and mean leg; the oldest windows unless ``newest``."""
    order = F.desc("window_start") if newest else F.asc("window_start")
    return (
        g1.orderBy(order)
        .limit(windows)
        .select(
            "window_start",
            half_up("total_distance_traveled_km", 2).alias("distance_km"),
            "total_deliveries",
            half_up("avg_distance_km", 2).alias("avg_distance_per_delivery"),
        )
    )


def fleet_performance(g1: DataFrame) -> DataFrame:
    """Speed, magic level and distance of the newest one-minute window.

    effective_speed_kmh divides the window's total distance by its mean
    duration in hours (total, not mean, distance), NULL when the mean is 0 or NULL.
    """
    mean_hours = F.col("avg_delivery_time_seconds") / F.lit(3600.0)
    return newest_row(g1).select(
        half_up("avg_reindeer_speed_kmh", 2).alias("avg_speed_kmh"),
        half_up(F.col("avg_magic_level") * 100, 2).alias("magic_level_pct"),
        F.col("total_distance_traveled_km").alias("total_distance_km"),
        half_up(F.try_divide(F.col("total_distance_traveled_km"), mean_hours), 2).alias(
            "effective_speed_kmh"
        ),
        half_up("avg_delivery_time_seconds", 2).alias("avg_time_per_delivery_sec"),
    )


def success_delay_trend(g4: DataFrame, windows: int = 50) -> DataFrame:
    """Success and delay rates of the newest ten-minute windows, newest first."""
    return (
        g4.orderBy(F.desc("window_start"))
        .limit(windows)
        .select(
            "window_start",
            half_up("success_rate_percentage", 2).alias("success_rate"),
            half_up("delay_rate_percentage", 2).alias("delay_rate"),
            F.col("period_deliveries").alias("total_deliveries"),
        )
    )


def summary_card(g4: DataFrame) -> DataFrame:
    """The newest ten-minute window as text with units."""
    return newest_row(g4).select(
        F.lit("Overall Performance").alias("metric_category"),
        F.col("period_deliveries").cast("string").alias("deliveries"),
        with_unit(F.col("success_rate_percentage"), 1, "%").alias("success_rate"),
        with_unit(F.col("avg_time_to_delivery_minutes"), 1, " min").alias("avg_time"),
        with_unit(F.col("period_distance_km"), 0, " km").alias("distance"),
        with_unit(F.col("avg_reindeer_speed"), 0, " km/h").alias("speed"),
    )


# --- queries on silver ------------------------------------------------------


def activity_feed(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recent validated events, newest first."""
    newest_first = [F.desc("delivery_timestamp"), F.asc("delivery_id")]
    return (
        top_k(silver, newest_first, k)
        .select(
            "delivery_timestamp",
            "city",
            "country",
            "region",
            "gift_type",
            "num_gifts",
            "status",
            F.col("delivery_time_seconds").alias("delivery_time_sec"),
            half_up("distance_from_previous_km", 2).alias("distance_km"),
            "weather_condition",
            half_up("reindeer_speed_kmh", 2).alias("speed_kmh"),
            half_up(F.col("magic_level") * 100, 2).alias("magic_pct"),
            "delivery_id",
        )
        .orderBy(*newest_first)
        .drop("delivery_id")
    )


def duration_buckets(
    silver: DataFrame,
    labels: list[str],
    label_col: str,
    span: str = "1 hour",
    now: Moment = None,
) -> DataFrame:
    """Row counts of recent events per duration bucket, in bucket order; empty buckets omitted."""
    kept = recent(silver, span, now)
    bucket = bucketize(F.col("delivery_time_seconds"), DURATION_EDGES, labels)
    counted = kept.groupBy(bucket.alias(label_col)).agg(
        F.count(F.lit(1)).alias("delivery_count")
    )
    return counted.orderBy(label_ordinal(F.col(label_col), labels)).select(
        label_col, "delivery_count"
    )


def duration_histogram(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Durations over the last hour in six fixed buckets."""
    return duration_buckets(silver, DURATION_LABELS, "time_bucket", "1 hour", now)


def weather_impact(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Deliveries, mean duration and success rate per weather over the last hour."""
    kept = recent(silver, "1 hour", now)
    n = F.count(F.lit(1))
    return (
        kept.groupBy("weather_condition")
        .agg(
            n.alias("delivery_count"),
            half_up(F.avg("delivery_time_seconds"), 2).alias("avg_delivery_time"),
            half_up(percent_of(F.count_if(F.col("status") == "delivered"), n), 2).alias(
                "success_rate_pct"
            ),
        )
        .orderBy(F.desc("delivery_count"), F.asc_nulls_last("weather_condition"))
    )


def geo_heatmap(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Deliveries per place over the last thirty minutes, busiest first."""
    keys = ["city", "country", "region", "latitude", "longitude"]
    kept = recent(silver, "30 minutes", now)
    return (
        kept.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("delivery_count"),
            F.sum("num_gifts").cast("long").alias("total_gifts"),
            half_up(F.avg("delivery_time_seconds"), 2).alias("avg_delivery_time"),
        )
        .orderBy(F.desc("delivery_count"), *keys)
    )


def status_breakdown(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Share of each status over the last fifteen minutes."""
    kept = recent(silver, "15 minutes", now)
    counted = kept.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(counted, "count", "percentage", 2)


# --- jobs -------------------------------------------------------------------


def progress_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs of the newest ten-minute progress window."""
    measures = [
        "period_deliveries", "period_gifts", "period_successful", "period_delayed",
        "success_rate_percentage", "delay_rate_percentage", "avg_time_to_delivery_minutes",
        "period_distance_km", "avg_reindeer_speed", "avg_magic_level",
    ]
    return progress_kpis(common.gold(spark, folder, OVERALL_PROGRESS, *measures))


def completion_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Completion rate and status counts of the newest one-minute windows, newest first."""
    measures = ["completion_percentage", "total_deliveries", "successful_deliveries", "delayed_deliveries"]
    return completion_trend(common.gold(spark, folder, SUMMARY_REALTIME, *measures))


def regions_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of the newest five-minute window, busiest first."""
    return regions_latest(common.gold(spark, folder, BY_REGION))


def gift_types_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gift types of the newest five-minute window, busiest first."""
    measures = [
        "total_deliveries", "total_gifts", "avg_delivery_time", "avg_adjusted_delivery_time",
        "success_rate_percentage",
    ]
    return gift_types_latest(common.gold(spark, folder, BY_GIFT_TYPE, *measures))


def top_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` busiest cities of the newest fifteen-minute window (ties by name)."""
    return top_cities(common.gold(spark, folder, TOP_CITIES))


def activity_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most recent validated events, newest first."""
    return activity_feed(common.silver(spark, folder))


def duration_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Durations over the last hour in six fixed buckets."""
    return duration_histogram(common.silver(spark, folder))


def weather_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, mean duration and success rate per weather over the last hour."""
    return weather_impact(common.silver(spark, folder))


def distance_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window distance, deliveries and mean leg; the oldest windows unless ``newest``."""
    measures = ["total_distance_traveled_km", "total_deliveries", "avg_distance_km"]
    return distance_trend(common.gold(spark, folder, SUMMARY_REALTIME, *measures))


def fleet_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speed, magic level and distance of the newest one-minute window."""
    measures = [
        "avg_reindeer_speed_kmh", "avg_magic_level", "total_distance_traveled_km",
        "avg_delivery_time_seconds",
    ]
    return fleet_performance(common.gold(spark, folder, SUMMARY_REALTIME, *measures))


def success_delay_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Success and delay rates of the newest ten-minute windows, newest first."""
    measures = ["success_rate_percentage", "delay_rate_percentage", "period_deliveries"]
    return success_delay_trend(common.gold(spark, folder, OVERALL_PROGRESS, *measures))


def geo_heatmap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per place over the last thirty minutes, busiest first."""
    return geo_heatmap(common.silver(spark, folder))


def status_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each status over the last fifteen minutes."""
    return status_breakdown(common.silver(spark, folder))


def summary_card_job(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ten-minute window as text with units."""
    measures = [
        "period_deliveries", "success_rate_percentage", "avg_time_to_delivery_minutes",
        "period_distance_km", "avg_reindeer_speed",
    ]
    return summary_card(common.gold(spark, folder, OVERALL_PROGRESS, *measures))


# --- DuckDB statements of the same queries (tests) ---------------------------

_RECENT = "WITH silver AS ({silver}), kept AS (SELECT * FROM silver WHERE delivery_timestamp >= (SELECT max(delivery_timestamp) FROM silver) - INTERVAL '{span}')"

PROGRESS_KPIS_SQL = f"""
SELECT window_start, period_deliveries AS total_deliveries, period_gifts AS total_gifts,
  period_successful AS successful_deliveries, period_delayed AS delayed_deliveries,
  {r('success_rate_percentage', 2)} AS success_rate_pct,
  {r('delay_rate_percentage', 2)} AS delay_rate_pct,
  {r('avg_time_to_delivery_minutes', 2)} AS avg_delivery_time_mins,
  {r('period_distance_km', 2)} AS total_distance_km,
  {r('avg_reindeer_speed', 2)} AS avg_speed_kmh,
  {r('avg_magic_level * 100', 2)} AS magic_level_pct
FROM ({OVERALL_PROGRESS_SQL}) ORDER BY window_start DESC LIMIT 1
"""

COMPLETION_TREND_SQL = f"""
SELECT window_start, {r('completion_percentage', 2)} AS completion_pct, total_deliveries,
  successful_deliveries, delayed_deliveries
FROM ({SUMMARY_REALTIME_SQL}) ORDER BY window_start DESC LIMIT 60
"""

REGIONS_LATEST_SQL = f"""
WITH g AS ({BY_REGION_SQL})
SELECT region, total_deliveries, total_gifts, successful_deliveries,
  {r('success_rate_percentage', 2)} AS success_rate_pct, countries_in_region, cities_visited,
  {r('avg_delivery_time', 2)} AS avg_delivery_time_sec
FROM g WHERE window_start = (SELECT max(window_start) FROM g)
ORDER BY total_deliveries DESC, region
"""

GIFT_TYPES_LATEST_SQL = f"""
WITH g AS ({BY_GIFT_TYPE_SQL})
SELECT gift_type, total_deliveries, total_gifts,
  {r('avg_delivery_time', 2)} AS avg_delivery_time_sec,
  {r('avg_adjusted_delivery_time', 2)} AS avg_adjusted_time_sec,
  {r('success_rate_percentage', 2)} AS success_rate_pct
FROM g WHERE window_start = (SELECT max(window_start) FROM g)
ORDER BY total_deliveries DESC, gift_type
"""

TOP_CITIES_SQL_QUERY = f"""
WITH g AS ({TOP_CITIES_SQL})
SELECT city, country, region, total_deliveries, total_gifts, successful_deliveries,
  {r('avg_delivery_time', 2)} AS avg_delivery_time_sec
FROM g WHERE window_start = (SELECT max(window_start) FROM g)
ORDER BY total_deliveries DESC, city, country, region LIMIT 10
"""

ACTIVITY_FEED_SQL = f"""
SELECT delivery_timestamp, city, country, region, gift_type, num_gifts, status,
  delivery_time_seconds AS delivery_time_sec,
  {r('distance_from_previous_km', 2)} AS distance_km, weather_condition,
  {r('reindeer_speed_kmh', 2)} AS speed_kmh, {r('magic_level * 100', 2)} AS magic_pct
FROM ({SILVER_SQL}) ORDER BY delivery_timestamp DESC, delivery_id LIMIT 100
"""

DURATION_HISTOGRAM_SQL = (
    _RECENT.format(silver=SILVER_SQL, span="1 hour")
    + """
SELECT time_bucket, count(*) AS delivery_count FROM (
  SELECT CASE WHEN delivery_time_seconds < 30 THEN '0-30 sec'
    WHEN delivery_time_seconds < 45 THEN '30-45 sec'
    WHEN delivery_time_seconds < 60 THEN '45-60 sec'
    WHEN delivery_time_seconds < 90 THEN '60-90 sec'
    WHEN delivery_time_seconds < 120 THEN '90-120 sec' ELSE '120+ sec' END AS time_bucket
  FROM kept) GROUP BY time_bucket
ORDER BY list_position(['0-30 sec', '30-45 sec', '45-60 sec', '60-90 sec', '90-120 sec', '120+ sec'], time_bucket)
"""
)

WEATHER_IMPACT_SQL = _RECENT.format(silver=SILVER_SQL, span="1 hour") + f"""
SELECT weather_condition, count(*) AS delivery_count,
  {r('avg(delivery_time_seconds)', 2)} AS avg_delivery_time,
  {r("count(*) FILTER (WHERE status = 'delivered') * 100.0 / count(*)", 2)} AS success_rate_pct
FROM kept GROUP BY weather_condition
ORDER BY delivery_count DESC, weather_condition NULLS LAST
"""

DISTANCE_TREND_SQL = f"""
SELECT window_start, {r('total_distance_traveled_km', 2)} AS distance_km, total_deliveries,
  {r('avg_distance_km', 2)} AS avg_distance_per_delivery
FROM ({SUMMARY_REALTIME_SQL}) ORDER BY window_start LIMIT 100
"""

FLEET_PERFORMANCE_SQL = f"""
SELECT {r('avg_reindeer_speed_kmh', 2)} AS avg_speed_kmh,
  {r('avg_magic_level * 100', 2)} AS magic_level_pct,
  total_distance_traveled_km AS total_distance_km,
  {r('total_distance_traveled_km / NULLIF(avg_delivery_time_seconds / 3600.0, 0)', 2)} AS effective_speed_kmh,
  {r('avg_delivery_time_seconds', 2)} AS avg_time_per_delivery_sec
FROM ({SUMMARY_REALTIME_SQL}) ORDER BY window_start DESC LIMIT 1
"""

SUCCESS_DELAY_TREND_SQL = f"""
SELECT window_start, {r('success_rate_percentage', 2)} AS success_rate,
  {r('delay_rate_percentage', 2)} AS delay_rate, period_deliveries AS total_deliveries
FROM ({OVERALL_PROGRESS_SQL}) ORDER BY window_start DESC LIMIT 50
"""

GEO_HEATMAP_SQL = _RECENT.format(silver=SILVER_SQL, span="30 minutes") + f"""
SELECT city, country, region, latitude, longitude, count(*) AS delivery_count,
  CAST(sum(num_gifts) AS BIGINT) AS total_gifts,
  {r('avg(delivery_time_seconds)', 2)} AS avg_delivery_time
FROM kept GROUP BY city, country, region, latitude, longitude
ORDER BY delivery_count DESC, city, country, region, latitude, longitude
"""

STATUS_BREAKDOWN_SQL = _RECENT.format(silver=SILVER_SQL, span="15 minutes") + f"""
SELECT status, count(*) AS count,
  {r('count(*) * 100.0 / sum(count(*)) OVER ()', 2)} AS percentage
FROM kept GROUP BY status
"""

SUMMARY_CARD_SQL = f"""
SELECT 'Overall Performance' AS metric_category,
  CAST(period_deliveries AS VARCHAR) AS deliveries,
  CAST(CAST(round(CAST(success_rate_percentage AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' AS success_rate,
  CAST(CAST(round(CAST(avg_time_to_delivery_minutes AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' min' AS avg_time,
  CAST(CAST(round(CAST(period_distance_km AS DECIMAL(38,10)), 0) AS DECIMAL(38,1)) AS VARCHAR) || ' km' AS distance,
  CAST(CAST(round(CAST(avg_reindeer_speed AS DECIMAL(38,10)), 0) AS DECIMAL(38,1)) AS VARCHAR) || ' km/h' AS speed
FROM ({OVERALL_PROGRESS_SQL}) ORDER BY window_start DESC LIMIT 1
"""
