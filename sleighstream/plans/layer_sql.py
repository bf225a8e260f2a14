"""DuckDB statements of the silver and gold layers, used to test the Spark jobs.

The tables are expected as views named after the delivery tables.  Columns
whose value is the processing clock (ingestion and calculation stamps) are
left out, since no second engine can reproduce them.
"""

from __future__ import annotations

# Accepted event-time text (RE2 syntax, matched against the whole value).
ISO_EVENT_TIME_RE2 = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"


def r(expr: str, places: int) -> str:
    """DuckDB text rounding a double half up the way the Spark jobs do."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


def silver_sql(table: str = "delivery_events") -> str:
    """Silver rows of a source-log table, without the ingestion stamp."""
    return f"""
SELECT delivery_id, delivery_timestamp,
  CAST(delivery_timestamp AS DATE) AS delivery_date,
  CAST(hour(delivery_timestamp) AS INTEGER) AS delivery_hour,
  CAST(minute(delivery_timestamp) AS INTEGER) AS delivery_minute,
  city, country, region, latitude, longitude, timezone, gift_type, num_gifts, status,
  delivery_time_seconds,
  CAST(delivery_time_seconds AS DOUBLE) / weather_impact_factor AS adjusted_delivery_time_seconds,
  distance_from_previous_km, weather_condition, weather_impact_factor,
  reindeer_speed_kmh, magic_level,
  CASE WHEN status = 'delivered' THEN 1 ELSE 0 END AS is_delivered,
  CASE WHEN status = 'delayed' THEN 1 ELSE 0 END AS is_delayed,
  CASE WHEN status = 'en_route' THEN 1 ELSE 0 END AS is_en_route,
  CASE WHEN distance_from_previous_km > 0
       THEN distance_from_previous_km / NULLIF(delivery_time_seconds, 0) * 3600.0
       ELSE CAST(0 AS DOUBLE) END AS effective_speed_kmh
FROM (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '{ISO_EVENT_TIME_RE2}')
         THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS delivery_timestamp,
    CAST(CASE weather_condition WHEN 'Clear' THEN 1.0 WHEN 'Cloudy' THEN 0.95
         WHEN 'Foggy' THEN 0.85 WHEN 'Snowy' THEN 0.75 ELSE 1.0 END AS DOUBLE)
      AS weather_impact_factor
  FROM {table}) AS e
WHERE delivery_id IS NOT NULL AND delivery_timestamp IS NOT NULL
  AND status IN ('en_route', 'delivered', 'delayed')
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND num_gifts > 0
"""


def valid_sql(table: str) -> str:
    """All source columns and the event time of a source-log table's rows that pass the silver rules."""
    return f"""
SELECT * REPLACE (CAST(committed_at AS TIMESTAMP) AS committed_at),
  CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) AS delivery_timestamp
FROM {table}
WHERE delivery_id IS NOT NULL AND regexp_full_match("timestamp", '{ISO_EVENT_TIME_RE2}')
  AND TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) IS NOT NULL
  AND status IN ('en_route', 'delivered', 'delayed')
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND num_gifts > 0
"""


SILVER_SQL = silver_sql("delivery_events")

_SUMMARY_MEASURES = """
  count(*) AS total_deliveries,
  CAST(sum(num_gifts) AS BIGINT) AS total_gifts_delivered,
  CAST(sum(is_delivered) AS BIGINT) AS successful_deliveries,
  CAST(sum(is_delayed) AS BIGINT) AS delayed_deliveries,
  CAST(sum(is_en_route) AS BIGINT) AS en_route_deliveries,
  CAST(sum(is_delivered) AS DOUBLE) / count(*) * 100 AS completion_percentage,
  CAST(sum(is_delayed) AS DOUBLE) / count(*) * 100 AS delay_rate_percentage,
  avg(delivery_time_seconds) AS avg_delivery_time_seconds,
  CAST(avg(CAST(adjusted_delivery_time_seconds AS DECIMAL(38,12))) AS DOUBLE) AS avg_adjusted_delivery_time_seconds,
  CAST(avg(CAST(distance_from_previous_km AS DECIMAL(38,12))) AS DOUBLE) AS avg_distance_km,
  CAST(avg(CAST(reindeer_speed_kmh AS DECIMAL(38,12))) AS DOUBLE) AS avg_reindeer_speed_kmh,
  CAST(avg(CAST(magic_level AS DECIMAL(38,12))) AS DOUBLE) AS avg_magic_level,
  max(delivery_time_seconds) AS max_delivery_time_seconds,
  min(delivery_time_seconds) AS min_delivery_time_seconds,
  CAST(sum(CAST(distance_from_previous_km AS DECIMAL(38,12))) AS DOUBLE) AS total_distance_traveled_km,
  count(DISTINCT region) AS unique_regions_visited,
  count(DISTINCT country) AS unique_countries_visited,
  count(DISTINCT city) AS unique_cities_visited"""

_BY_REGION_MEASURES = """
  count(*) AS total_deliveries,
  CAST(sum(num_gifts) AS BIGINT) AS total_gifts,
  CAST(sum(is_delivered) AS BIGINT) AS successful_deliveries,
  CAST(sum(is_delayed) AS BIGINT) AS delayed_deliveries,
  CAST(sum(is_delivered) AS DOUBLE) / count(*) * 100 AS success_rate_percentage,
  avg(delivery_time_seconds) AS avg_delivery_time,
  CAST(avg(CAST(magic_level AS DECIMAL(38,12))) AS DOUBLE) AS avg_magic_level,
  CAST(sum(CAST(distance_from_previous_km AS DECIMAL(38,12))) AS DOUBLE) AS total_distance_km,
  count(DISTINCT country) AS countries_in_region,
  count(DISTINCT city) AS cities_visited"""

_BY_GIFT_TYPE_MEASURES = """
  count(*) AS total_deliveries,
  CAST(sum(num_gifts) AS BIGINT) AS total_gifts,
  CAST(sum(is_delivered) AS BIGINT) AS successful_deliveries,
  CAST(sum(is_delivered) AS DOUBLE) / count(*) * 100 AS success_rate_percentage,
  avg(delivery_time_seconds) AS avg_delivery_time,
  CAST(avg(CAST(adjusted_delivery_time_seconds AS DECIMAL(38,12))) AS DOUBLE) AS avg_adjusted_delivery_time,
  max(delivery_time_seconds) AS max_delivery_time,
  min(delivery_time_seconds) AS min_delivery_time"""

OVERALL_PROGRESS_MEASURES_SQL = """
  count(*) AS period_deliveries,
  CAST(sum(num_gifts) AS BIGINT) AS period_gifts,
  CAST(sum(is_delivered) AS BIGINT) AS period_successful,
  CAST(sum(is_delayed) AS BIGINT) AS period_delayed,
  CAST(sum(is_en_route) AS BIGINT) AS period_en_route,
  CAST(sum(is_delivered) AS DOUBLE) / count(*) * 100 AS success_rate_percentage,
  CAST(sum(is_delayed) AS DOUBLE) / count(*) * 100 AS delay_rate_percentage,
  avg(delivery_time_seconds) AS avg_time_to_delivery,
  avg(delivery_time_seconds) / 60.0 AS avg_time_to_delivery_minutes,
  CAST(sum(CAST(distance_from_previous_km AS DECIMAL(38,12))) AS DOUBLE) AS period_distance_km,
  CAST(avg(CAST(reindeer_speed_kmh AS DECIMAL(38,12))) AS DOUBLE) AS avg_reindeer_speed,
  CAST(avg(CAST(magic_level AS DECIMAL(38,12))) AS DOUBLE) AS avg_magic_level,
  count(*) FILTER (WHERE weather_condition = 'Clear') AS clear_weather_count,
  count(*) FILTER (WHERE weather_condition = 'Snowy') AS snowy_weather_count,
  count(*) FILTER (WHERE weather_condition = 'Foggy') AS foggy_weather_count,
  count(*) FILTER (WHERE weather_condition = 'Cloudy') AS cloudy_weather_count"""

_TOP_CITIES_MEASURES = """
  count(*) AS total_deliveries,
  CAST(sum(num_gifts) AS BIGINT) AS total_gifts,
  CAST(sum(is_delivered) AS BIGINT) AS successful_deliveries,
  avg(delivery_time_seconds) AS avg_delivery_time"""


def gold_sql(minutes: int, keys: list[str], measures: str, silver: str = SILVER_SQL) -> str:
    """Closed windows of a gold roll-up over silver rows, without ``calculated_at``."""
    key_sel = "".join(f"{k}, " for k in keys)
    return f"""
WITH silver AS ({silver}),
bounds AS (SELECT max(delivery_timestamp) - INTERVAL '5 minutes' AS cutoff FROM silver),
rolled AS (
  SELECT time_bucket(INTERVAL '{minutes} minutes', delivery_timestamp) AS window_start,
    {key_sel}{measures}
  FROM silver GROUP BY ALL)
SELECT rolled.*, window_start + INTERVAL '{minutes} minutes' AS window_end
FROM rolled, bounds
WHERE window_start + INTERVAL '{minutes} minutes' <= bounds.cutoff
"""


def _ordered(sql: str, keys: list[str]) -> str:
    cols = ", ".join(["window_start", "window_end", *keys])
    return f"SELECT {cols}, * EXCLUDE (window_start, window_end{''.join(', ' + k for k in keys)}) FROM ({sql})"


SUMMARY_REALTIME_SQL = _ordered(gold_sql(1, [], _SUMMARY_MEASURES), [])
BY_REGION_SQL = _ordered(gold_sql(5, ["region"], _BY_REGION_MEASURES), ["region"])
BY_GIFT_TYPE_SQL = _ordered(gold_sql(5, ["gift_type"], _BY_GIFT_TYPE_MEASURES), ["gift_type"])
OVERALL_PROGRESS_SQL = _ordered(gold_sql(10, [], OVERALL_PROGRESS_MEASURES_SQL), [])
TOP_CITIES_SQL = _ordered(
    gold_sql(15, ["city", "country", "region"], _TOP_CITIES_MEASURES), ["city", "country", "region"]
)
