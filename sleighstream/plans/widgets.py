"""Chart and tile data for the dashboard widgets.

Widgets differ from the dashboard queries in columns, precision or
direction, so each has its own function; jobs build the layers they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_up, percent_of
from ..operators.relational import latest_window
from ..operators.rollups import BY_GIFT_TYPE, BY_REGION, OVERALL_PROGRESS, SUMMARY_REALTIME, TOP_CITIES
from . import common
from .dashboard import Moment, duration_buckets, newest_row, recent
from .layer_sql import (
    BY_GIFT_TYPE_SQL,
    BY_REGION_SQL,
    OVERALL_PROGRESS_SQL,
    SILVER_SQL,
    SUMMARY_REALTIME_SQL,
    TOP_CITIES_SQL,
    r,
)

# Short labels of the duration buckets on the column chart (same edges as the histogram).
SHORT_DURATION_LABELS = ["0-30s", "30-45s", "45-60s", "60-90s", "90-120s", "120s+"]


def kpi_tiles(g4: DataFrame) -> DataFrame:
    """The six single-number tiles of the newest ten-minute window."""
    return newest_row(g4).select(
        half_up("success_rate_percentage", 1).alias("success_rate"),
        F.col("period_deliveries").alias("deliveries"),
        half_up("avg_time_to_delivery_minutes", 1).alias("avg_minutes"),
        half_up("period_distance_km", 0).alias("distance_km"),
        half_up("avg_reindeer_speed", 0).alias("speed_kmh"),
        half_up(F.col("avg_magic_level") * 100, 1).alias("magic_pct"),
    )


def rate_trend(g1: DataFrame, windows: int = 60, newest: bool = False) -> DataFrame:
    """Success and delay rate per one-minute window; the oldest windows unless ``newest``."""
    order = F.desc("window_start") if newest else F.asc("window_start")
    return (
        g1.orderBy(order)
        .limit(windows)
        .select(
            F.col("window_start").alias("time"),
            half_up("completion_percentage", 2).alias("success_rate"),
            half_up(percent_of(F.col("delayed_deliveries"), F.col("total_deliveries")), 2).alias(
                "delay_rate"
            ),
        )
        .orderBy(F.desc("time") if newest else F.asc("time"))
    )


def region_bars(g2: DataFrame) -> DataFrame:
    """Deliveries, gifts and success rate per region in the newest five-minute window."""
    return (
        latest_window(g2)
        .select(
            "region",
            "total_deliveries",
            "total_gifts",
            half_up("success_rate_percentage", 1).alias("success_rate"),
        )
        .orderBy(F.desc("total_deliveries"), "region")
    )


def gift_type_bars(g3: DataFrame) -> DataFrame:
    """Deliveries and mean duration per gift type in the newest five-minute window."""
    return (
        latest_window(g3)
        .select(
            "gift_type",
            "total_deliveries",
            half_up("avg_delivery_time", 1).alias("avg_time_sec"),
        )
        .orderBy(F.desc("total_deliveries"), "gift_type")
    )


def city_leaderboard(g5: DataFrame, k: int = 10) -> DataFrame:
    """Ranked top ``k`` cities of the newest fifteen-minute window.

    The ranking window runs over the ``k`` rows left after the bounded top-k,
    never over the whole table.
    """
    order = [F.desc("total_deliveries"), F.asc("city"), F.asc("country"), F.asc("region")]
    top = latest_window(g5).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city",
        "country",
        "region",
        "total_deliveries",
        "total_gifts",
        half_up("avg_delivery_time", 1).alias("avg_time_sec"),
    ).orderBy("rank")


def live_feed(silver: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most recent validated deliveries with a clock-time label."""
    return (
        silver.orderBy(F.desc("delivery_timestamp"), F.asc("delivery_id"))
        .limit(k)
        .select(
            F.date_format("delivery_timestamp", "HH:mm:ss").alias("time"),
            "city",
            "country",
            "gift_type",
            "num_gifts",
            "status",
            F.col("delivery_time_seconds").alias("time_sec"),
            F.col("weather_condition").alias("weather"),
            "delivery_timestamp",
            "delivery_id",
        )
        .orderBy(F.desc("delivery_timestamp"), F.asc("delivery_id"))
        .drop("delivery_timestamp", "delivery_id")
    )


def duration_columns(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Durations over the last hour in six buckets with short labels."""
    return duration_buckets(silver, SHORT_DURATION_LABELS, "time_range", "1 hour", now)


def weather_pie(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Deliveries and mean duration per weather condition over the last hour."""
    return (
        recent(silver, "1 hour", now)
        .groupBy("weather_condition")
        .agg(
            F.count(F.lit(1)).alias("count"),
            half_up(F.avg("delivery_time_seconds"), 1).alias("avg_time"),
        )
        .orderBy(F.desc("count"), F.asc_nulls_last("weather_condition"))
    )


def distance_area(g1: DataFrame, windows: int = 100, newest: bool = False) -> DataFrame:
    """Distance and deliveries per one-minute window; the oldest windows unless ``newest``."""
    order = F.desc("window_start") if newest else F.asc("window_start")
    return (
        g1.orderBy(order)
        .limit(windows)
        .select(
            F.col("window_start").alias("time"),
            half_up("total_distance_traveled_km", 1).alias("distance_km"),
            "total_deliveries",
        )
    )


def map_points(silver: DataFrame, now: Moment = None) -> DataFrame:
    """Deliveries and gifts per city and coordinate pair over the last thirty minutes."""
    return (
        recent(silver, "30 minutes", now)
        .groupBy("city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .agg(
            F.count(F.lit(1)).alias("delivery_count"),
            F.sum("num_gifts").cast("long").alias("total_gifts"),
        )
        .orderBy(F.desc("delivery_count"), "city", "lat", "lon")
    )


# --- jobs -------------------------------------------------------------------


def kpi_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The six single-number tiles of the newest ten-minute window."""
    measures = [
        "success_rate_percentage", "period_deliveries", "avg_time_to_delivery_minutes",
        "period_distance_km", "avg_reindeer_speed", "avg_magic_level",
    ]
    return kpi_tiles(common.gold(spark, folder, OVERALL_PROGRESS, *measures))


def rate_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Success and delay rate per one-minute window; the oldest windows unless ``newest``."""
    measures = ["completion_percentage", "delayed_deliveries", "total_deliveries"]
    return rate_trend(common.gold(spark, folder, SUMMARY_REALTIME, *measures))


def region_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, gifts and success rate per region in the newest five-minute window."""
    measures = ["total_deliveries", "total_gifts", "success_rate_percentage"]
    return region_bars(common.gold(spark, folder, BY_REGION, *measures))


def gift_type_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and mean duration per gift type in the newest five-minute window."""
    measures = ["total_deliveries", "avg_delivery_time"]
    return gift_type_bars(common.gold(spark, folder, BY_GIFT_TYPE, *measures))


def city_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked top ``k`` cities of the newest fifteen-minute window."""
    measures = ["total_deliveries", "total_gifts", "avg_delivery_time"]
    return city_leaderboard(common.gold(spark, folder, TOP_CITIES, *measures))


def live_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most recent validated deliveries with a clock-time label."""
    return live_feed(common.silver(spark, folder))


def duration_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Durations over the last hour in six buckets with short labels."""
    return duration_columns(common.silver(spark, folder))


def weather_pie_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and mean duration per weather condition over the last hour."""
    return weather_pie(common.silver(spark, folder))


def distance_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and deliveries per one-minute window; the oldest windows unless ``newest``."""
    measures = ["total_distance_traveled_km", "total_deliveries"]
    return distance_area(common.gold(spark, folder, SUMMARY_REALTIME, *measures))


def map_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and gifts per city and coordinate pair over the last thirty minutes."""
    return map_points(common.silver(spark, folder))


# --- DuckDB statements of the same queries (tests) ---------------------------

_RECENT = "WITH silver AS ({silver}), kept AS (SELECT * FROM silver WHERE delivery_timestamp >= (SELECT max(delivery_timestamp) FROM silver) - INTERVAL '{span}')"

KPI_TILES_SQL = f"""
SELECT {r('success_rate_percentage', 1)} AS success_rate, period_deliveries AS deliveries,
  {r('avg_time_to_delivery_minutes', 1)} AS avg_minutes, {r('period_distance_km', 0)} AS distance_km,
  {r('avg_reindeer_speed', 0)} AS speed_kmh, {r('avg_magic_level * 100', 1)} AS magic_pct
FROM ({OVERALL_PROGRESS_SQL}) ORDER BY window_start DESC LIMIT 1
"""

RATE_TREND_SQL = f"""
SELECT window_start AS time, {r('completion_percentage', 2)} AS success_rate,
  {r('delayed_deliveries * 100.0 / total_deliveries', 2)} AS delay_rate
FROM ({SUMMARY_REALTIME_SQL}) ORDER BY window_start LIMIT 60
"""

REGION_BARS_SQL = f"""
WITH g AS ({BY_REGION_SQL})
SELECT region, total_deliveries, total_gifts, {r('success_rate_percentage', 1)} AS success_rate
FROM g WHERE window_start = (SELECT max(window_start) FROM g)
ORDER BY total_deliveries DESC, region
"""

GIFT_TYPE_BARS_SQL = f"""
WITH g AS ({BY_GIFT_TYPE_SQL})
SELECT gift_type, total_deliveries, {r('avg_delivery_time', 1)} AS avg_time_sec
FROM g WHERE window_start = (SELECT max(window_start) FROM g)
ORDER BY total_deliveries DESC, gift_type
"""

CITY_LEADERBOARD_SQL = f"""
WITH g AS ({TOP_CITIES_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_deliveries DESC, city, country, region) AS INTEGER) AS rank,
    city, country, region, total_deliveries, total_gifts, {r('avg_delivery_time', 1)} AS avg_time_sec
  FROM g WHERE window_start = (SELECT max(window_start) FROM g))
WHERE rank <= 10 ORDER BY rank
"""

LIVE_FEED_SQL = f"""
SELECT strftime(delivery_timestamp, '%H:%M:%S') AS time, city, country, gift_type, num_gifts,
  status, delivery_time_seconds AS time_sec, weather_condition AS weather
FROM ({SILVER_SQL}) ORDER BY delivery_timestamp DESC, delivery_id LIMIT 50
"""

DURATION_COLUMNS_SQL = (
    _RECENT.format(silver=SILVER_SQL, span="1 hour")
    + """
SELECT time_range, count(*) AS delivery_count FROM (
  SELECT CASE WHEN delivery_time_seconds < 30 THEN '0-30s'
    WHEN delivery_time_seconds < 45 THEN '30-45s'
    WHEN delivery_time_seconds < 60 THEN '45-60s'
    WHEN delivery_time_seconds < 90 THEN '60-90s'
    WHEN delivery_time_seconds < 120 THEN '90-120s' ELSE '120s+' END AS time_range
  FROM kept) GROUP BY time_range
ORDER BY list_position(['0-30s', '30-45s', '45-60s', '60-90s', '90-120s', '120s+'], time_range)
"""
)

WEATHER_PIE_SQL = _RECENT.format(silver=SILVER_SQL, span="1 hour") + f"""
SELECT weather_condition, count(*) AS count, {r('avg(delivery_time_seconds)', 1)} AS avg_time
FROM kept GROUP BY weather_condition ORDER BY count DESC, weather_condition NULLS LAST
"""

DISTANCE_AREA_SQL = f"""
SELECT window_start AS time, {r('total_distance_traveled_km', 1)} AS distance_km, total_deliveries
FROM ({SUMMARY_REALTIME_SQL}) ORDER BY window_start LIMIT 100
"""

MAP_POINTS_SQL = _RECENT.format(silver=SILVER_SQL, span="30 minutes") + """
SELECT city, latitude AS lat, longitude AS lon, count(*) AS delivery_count,
  CAST(sum(num_gifts) AS BIGINT) AS total_gifts
FROM kept GROUP BY city, latitude, longitude ORDER BY delivery_count DESC, city, lat, lon
"""
