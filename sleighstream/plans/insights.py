"""Derived dashboard insights: running totals, KPI changes and grades,
filters, alerts and gift-type extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_up, percent_of
from ..functions.timecols import micros_literal, to_micros, trailing
from ..operators.relational import change_from_previous, running_totals
from ..operators.rollups import BY_REGION, OVERALL_PROGRESS, SUMMARY_REALTIME, gold_batch
from . import common
from .dashboard import Moment, newest_row, resolve_now
from .layer_sql import BY_REGION_SQL, OVERALL_PROGRESS_SQL, SILVER_SQL, SUMMARY_REALTIME_SQL, r

# Dashboard colour bands and targets for the progress KPIs.
SUCCESS_GREEN_ABOVE = 80.0
SUCCESS_YELLOW_FROM = 70.0
SUCCESS_TARGET = 85.0
MINUTES_TARGET = 0.75
SPEED_RANGE = (800.0, 1200.0)
MAGIC_TARGET = 85.0

# Preset trailing ranges of the dashboard filter.
PRESET_RANGES = {"5 minutes", "15 minutes", "1 hour", "4 hours"}


def cumulative_totals(g1: DataFrame) -> DataFrame:
    """Running totals of deliveries, gifts and distance across one-minute windows."""
    totals = running_totals(
        g1,
        "window_start",
        {
            "cumulative_deliveries": "total_deliveries",
            "cumulative_gifts": "total_gifts_delivered",
            "cumulative_distance_km": "total_distance_traveled_km",
        },
    )
    return totals.select(
        "window_start",
        "total_deliveries",
        F.col("cumulative_deliveries").cast("long").alias("cumulative_deliveries"),
        F.col("cumulative_gifts").cast("long").alias("cumulative_gifts"),
        F.col("cumulative_distance_km").cast("double").alias("cumulative_distance_km"),
    ).orderBy("window_start")


def kpi_deltas(g4: DataFrame) -> DataFrame:
    """Change of each progress KPI from the previous non-empty ten-minute window."""
    changes = change_from_previous(
        g4,
        "window_start",
        {
            "deliveries_change": F.col("period_deliveries"),
            "success_rate_change": F.col("success_rate_percentage"),
            "delay_rate_change": F.col("delay_rate_percentage"),
            "avg_minutes_change": F.col("avg_time_to_delivery_minutes"),
            "distance_change": F.col("period_distance_km"),
            "speed_change": F.col("avg_reindeer_speed"),
            "magic_pct_change": F.col("avg_magic_level") * 100,
        },
    )
    return changes.select(
        "window_start",
        F.col("deliveries_change").cast("long").alias("deliveries_change"),
        *[
            F.col(c).cast("double").alias(c)
            for c in [
                "success_rate_change",
                "delay_rate_change",
                "avg_minutes_change",
                "distance_change",
                "speed_change",
                "magic_pct_change",
            ]
        ],
    ).orderBy("window_start")


def kpi_status_grades(g4: DataFrame) -> DataFrame:
    """Grade the newest ten-minute window against colour bands and targets (NULL stays NULL)."""
    success = F.col("success_rate_percentage")
    minutes = F.col("avg_time_to_delivery_minutes")
    speed = F.col("avg_reindeer_speed")
    magic = F.col("avg_magic_level") * 100
    color = (
        F.when(success > SUCCESS_GREEN_ABOVE, "green")
        .when(success >= SUCCESS_YELLOW_FROM, "yellow")
        .when(success < SUCCESS_YELLOW_FROM, "red")
    )
    return newest_row(g4).select(
        "window_start",
        success.alias("success_rate_pct"),
        color.alias("success_color"),
        (success >= SUCCESS_TARGET).alias("success_meets_target"),
        minutes.alias("avg_minutes"),
        (minutes <= MINUTES_TARGET).alias("minutes_meets_target"),
        speed.alias("speed_kmh"),
        speed.between(*SPEED_RANGE).alias("speed_in_range"),
        magic.alias("magic_pct"),
        (magic >= MAGIC_TARGET).alias("magic_meets_target"),
    )


def filtered_events_slice(
    silver: DataFrame,
    time_range: str | tuple | None = None,
    regions: list[str] | None = None,
    statuses: list[str] | None = None,
    now: Moment = None,
) -> DataFrame:
    """Validated deliveries in a time range, optionally limited to regions and statuses.

    ``time_range`` is a preset ('5 minutes', '15 minutes', '1 hour', '4 hours')
    kept as ``ts >= now - range``, a ``(start, end)`` pair kept as
    ``start <= ts < end``, or None for all time.  ``None`` lists mean all; an
    empty list keeps nothing.  With everything None (the filter's reset
    state) the result is silver itself.
    """
    ts = F.col("delivery_timestamp")
    if time_range is None:
        kept = silver
    elif isinstance(time_range, tuple):
        start, end = (micros_literal(to_micros(t)) for t in time_range)
        kept = silver.filter((ts >= start) & (ts < end))
        if "delivery_date" in silver.columns:  # the same bounds on the date prune a stored table's partitions
            kept = kept.filter(F.col("delivery_date").between(F.to_date(start), F.to_date(end)))
    else:
        if time_range not in PRESET_RANGES:
            raise ValueError(f"unknown range {time_range!r}; use one of {sorted(PRESET_RANGES)}")
        moment = resolve_now(silver, now)
        if moment is None:
            return silver.filter(F.lit(False))
        kept = trailing(silver, time_range, moment)
    if regions is not None:
        kept = kept.filter(F.col("region").isin(list(regions)) if regions else F.lit(False))
    if statuses is not None:
        kept = kept.filter(F.col("status").isin(list(statuses)) if statuses else F.lit(False))
    return kept


def delay_alerts(
    g2: DataFrame,
    g4: DataFrame,
    max_delay_pct: float = 8.0,
    max_magic_drop_pts: float = 1.0,
) -> DataFrame:
    """Alerts for regional windows with a high delay rate and for sharp magic-level drops."""
    rate = percent_of(F.col("delayed_deliveries"), F.col("total_deliveries"))
    regional = (
        g2.withColumn("value", rate)
        .filter(F.col("value") > max_delay_pct)
        .select(
            F.lit("high_delay_rate").alias("alert_type"),
            "window_start",
            F.col("region").alias("subject"),
            "value",
            F.lit(None).cast("double").alias("previous_value"),
        )
    )
    magic = F.col("avg_magic_level") * 100
    drops = (
        g4.select("window_start", magic.alias("value"))
        .withColumn("previous_value", F.lag("value").over(Window.orderBy("window_start")))
        .filter(F.col("previous_value") - F.col("value") > max_magic_drop_pts)
        .select(
            F.lit("magic_level_drop").alias("alert_type"),
            "window_start",
            F.lit("overall").alias("subject"),
            F.col("value").cast("double").alias("value"),
            F.col("previous_value").cast("double").alias("previous_value"),
        )
    )
    return regional.unionByName(drops)


def delay_drivers(silver: DataFrame) -> DataFrame:
    """Delay rate by hour of day and exact weather text over validated deliveries.

    Shows where delays concentrate (late evening, snow and fog); one grouped
    aggregation with map-side combining, so a busy hour costs nothing extra.
    """
    n = F.count(F.lit(1))
    delayed = F.sum("is_delayed")
    return (
        silver.groupBy("delivery_hour", "weather_condition")
        .agg(
            n.alias("deliveries"),
            delayed.cast("long").alias("delayed"),
            half_up(percent_of(delayed, n), 2).alias("delay_rate_pct"),
        )
        .orderBy("delivery_hour", F.asc_nulls_last("weather_condition"))
    )


def rate_out_of_range(g1: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """One-minute gold rows whose completion or delay percentage lies outside [lo, hi].

    The bounds are inside the range and NULL is never out of range; with the
    default bounds nothing is returned, since both are shares of the window.
    """
    def outside(col: str):
        return F.coalesce((F.col(col) < lo) | (F.col(col) > hi), F.lit(False))

    return g1.filter(outside("completion_percentage") | outside("delay_rate_percentage"))


def gift_type_duration_extremes(silver: DataFrame) -> DataFrame:
    """Fastest and slowest gift type by mean duration (ties go to the first name)."""
    means = (
        silver.groupBy("gift_type")
        .agg(F.avg("delivery_time_seconds").alias("mean"))
        .filter(F.col("mean").isNotNull())
    )
    # One row per gift type; min_by/max_by on (mean, name) break ties by name.
    return means.agg(
        F.min_by("gift_type", F.struct("mean", "gift_type")).alias("fastest_gift_type"),
        F.min("mean").alias("fastest_avg_seconds"),
        F.min_by("gift_type", F.struct(-F.col("mean"), F.col("gift_type"))).alias(
            "slowest_gift_type"
        ),
        F.max("mean").alias("slowest_avg_seconds"),
    )


# --- jobs -------------------------------------------------------------------


def cumulative_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of deliveries, gifts and distance across one-minute windows."""
    measures = ["total_deliveries", "total_gifts_delivered", "total_distance_traveled_km"]
    return cumulative_totals(common.gold(spark, folder, SUMMARY_REALTIME, *measures))


def kpi_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each progress KPI from the previous non-empty ten-minute window."""
    measures = [
        "period_deliveries", "success_rate_percentage", "delay_rate_percentage",
        "avg_time_to_delivery_minutes", "period_distance_km", "avg_reindeer_speed", "avg_magic_level",
    ]
    return kpi_deltas(common.gold(spark, folder, OVERALL_PROGRESS, *measures))


def kpi_status_grades_job(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the newest ten-minute window against colour bands and targets (NULL stays NULL)."""
    measures = [
        "success_rate_percentage", "avg_time_to_delivery_minutes", "avg_reindeer_speed", "avg_magic_level",
    ]
    return kpi_status_grades(common.gold(spark, folder, OVERALL_PROGRESS, *measures))


def filtered_events_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    """The filter's reset state: all time, all regions, all statuses."""
    return filtered_events_slice(common.silver(spark, folder))


def delay_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """High regional delay rates and sharp magic-level drops in the closed gold windows."""
    silver = common.silver(spark, folder)
    regions = gold_batch(silver, BY_REGION, columns=["delayed_deliveries", "total_deliveries"])
    return delay_alerts(regions, gold_batch(silver, OVERALL_PROGRESS, columns=["avg_magic_level"]))


def delay_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delay rate by hour of day and exact weather text over validated deliveries."""
    return delay_drivers(common.silver(spark, folder))


def rate_out_of_range_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute gold rows whose completion or delay percentage lies outside [lo, hi]."""
    return rate_out_of_range(common.gold(spark, folder, SUMMARY_REALTIME))


def gift_type_duration_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest and slowest gift type by mean duration (ties go to the first name)."""
    return gift_type_duration_extremes(common.silver(spark, folder))


# --- DuckDB statements of the same queries (tests) ---------------------------

CUMULATIVE_TOTALS_SQL = f"""
SELECT window_start, total_deliveries,
  CAST(sum(total_deliveries) OVER w AS BIGINT) AS cumulative_deliveries,
  CAST(coalesce(sum(total_gifts_delivered) OVER w, 0) AS BIGINT) AS cumulative_gifts,
  CAST(coalesce(sum(CAST(total_distance_traveled_km AS DECIMAL(38,12))) OVER w, 0) AS DOUBLE) AS cumulative_distance_km
FROM ({SUMMARY_REALTIME_SQL})
WINDOW w AS (ORDER BY window_start RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY window_start
"""

KPI_DELTAS_SQL = f"""
SELECT window_start,
  period_deliveries - lag(period_deliveries) OVER w AS deliveries_change,
  success_rate_percentage - lag(success_rate_percentage) OVER w AS success_rate_change,
  delay_rate_percentage - lag(delay_rate_percentage) OVER w AS delay_rate_change,
  avg_time_to_delivery_minutes - lag(avg_time_to_delivery_minutes) OVER w AS avg_minutes_change,
  period_distance_km - lag(period_distance_km) OVER w AS distance_change,
  avg_reindeer_speed - lag(avg_reindeer_speed) OVER w AS speed_change,
  avg_magic_level * 100 - lag(avg_magic_level * 100) OVER w AS magic_pct_change
FROM ({OVERALL_PROGRESS_SQL}) WINDOW w AS (ORDER BY window_start) ORDER BY window_start
"""

KPI_STATUS_GRADES_SQL = f"""
SELECT window_start, success_rate_percentage AS success_rate_pct,
  CASE WHEN success_rate_percentage > 80 THEN 'green' WHEN success_rate_percentage >= 70 THEN 'yellow'
       WHEN success_rate_percentage < 70 THEN 'red' END AS success_color,
  success_rate_percentage >= 85 AS success_meets_target,
  avg_time_to_delivery_minutes AS avg_minutes, avg_time_to_delivery_minutes <= 0.75 AS minutes_meets_target,
  avg_reindeer_speed AS speed_kmh, avg_reindeer_speed BETWEEN 800 AND 1200 AS speed_in_range,
  avg_magic_level * 100 AS magic_pct, avg_magic_level * 100 >= 85 AS magic_meets_target
FROM ({OVERALL_PROGRESS_SQL}) ORDER BY window_start DESC LIMIT 1
"""

GIFT_TYPE_DURATION_EXTREMES_SQL = f"""
WITH means AS (SELECT gift_type, avg(delivery_time_seconds) AS mean FROM ({SILVER_SQL})
               GROUP BY gift_type HAVING avg(delivery_time_seconds) IS NOT NULL)
SELECT arg_min(gift_type, (mean, gift_type)) AS fastest_gift_type, min(mean) AS fastest_avg_seconds,
  arg_min(gift_type, (-mean, gift_type)) AS slowest_gift_type, max(mean) AS slowest_avg_seconds
FROM means
"""

DELAY_ALERTS_SQL = f"""
SELECT 'high_delay_rate' AS alert_type, window_start, region AS subject,
  delayed_deliveries * 100.0 / total_deliveries AS value, CAST(NULL AS DOUBLE) AS previous_value
FROM ({BY_REGION_SQL}) WHERE delayed_deliveries * 100.0 / total_deliveries > 8.0
UNION ALL
SELECT 'magic_level_drop', window_start, 'overall', value, previous_value FROM (
  SELECT window_start, avg_magic_level * 100 AS value,
    lag(avg_magic_level * 100) OVER (ORDER BY window_start) AS previous_value
  FROM ({OVERALL_PROGRESS_SQL})) WHERE previous_value - value > 1.0
"""

DELAY_DRIVERS_SQL = f"""
SELECT delivery_hour, weather_condition, count(*) AS deliveries, CAST(sum(is_delayed) AS BIGINT) AS delayed,
  {r('sum(is_delayed) * 100.0 / count(*)', 2)} AS delay_rate_pct
FROM ({SILVER_SQL}) GROUP BY delivery_hour, weather_condition
ORDER BY delivery_hour, weather_condition NULLS LAST
"""
