"""Jobs that follow deliveries, sleighs and cities over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audits import late_drops_by_window
from ..operators.current_state import merge_deliveries
from ..operators.durations import duration_medians, predict_durations
from ..operators.enrich import bronze, validated
from ..operators.network import route_network_hubs
from ..operators.stops import STOP, current_reports, gift_coverage, route_tracks
from ..operators.weather import fill_missing_weather
from ..sources.log import stream_path
from ..sources.tables import ensure_schema
from ..streaming import pipeline
from ..streaming.quality_watch import METRICS, hourly_quality, start_quality_watch
from ..streaming.sessions import SESSIONS, start_work_sessions
from . import common
from .layer_sql import ISO_EVENT_TIME_RE2, valid_sql
from .layers import EVENTS_FILE

STATE = "current_deliveries"


def whole_log(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows of the delivery log, those that arrived last included."""
    return validated(common.source(spark, folder, "delivery_events").unionByName(common.source(spark, folder, "delivery_backlog")))


def apply_delivery_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current state of all deliveries, then merge the reports that came later into it."""
    layout = pipeline.new_layout(spark, "state")
    ensure_schema(spark, layout.schema)
    for version, source in enumerate(["delivery_events", "delivery_backlog"]):
        rows = validated(common.source(spark, folder, source))
        state = merge_deliveries(spark, rows, layout.table(STATE), f"{layout.path(STATE)}/version={version}")
    return state.select(
        *STOP, "delivery_id", "status", "num_gifts", "delivery_timestamp", "committed_at",
        F.size("commits").cast("long").alias("reports"), "change",
    )


def track_sleighs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stops, gifts, distance, last place and longest run of delays of every sleigh."""
    return route_tracks(whole_log(spark, folder))


def city_gift_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gifts delivered in each city against its population."""
    current = current_reports(whole_log(spark, folder), ["city", "status", "num_gifts"])
    return gift_coverage(current, common.source(spark, folder, "city_directory"))


def route_network_hubs_job(spark: SparkSession, folder: str) -> DataFrame:
    """How central each city is in the network of route legs."""
    return route_network_hubs(common.source(spark, folder, "delivery_events"), common.source(spark, folder, "city_directory"))


def predict_delivery_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds that each stop of the later arrivals should take, learned from the earlier ones."""
    medians = duration_medians(validated(common.source(spark, folder, "delivery_events")))
    keys = [*STOP, "committed_at"]
    later = validated(common.source(spark, folder, "delivery_backlog")).dropDuplicates(keys)
    return predict_durations(later, medians).select(*keys, "predicted_seconds")


def late_drops_by_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per minute that a stream fed hour by hour drops as late."""
    return late_drops_by_window(validated(common.source(spark, folder, "delivery_events")))


def fill_missing_weather_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid report with its weather, taken from the city's latest earlier report where it is missing."""
    return fill_missing_weather(validated(common.source(spark, folder, "delivery_events")))


def stream_quality_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log without dropping a row, and count what keeps and breaks each rule by commit hour."""
    layout = pipeline.new_layout(spark, "quality")
    raw = stream_path(spark, folder, name_pattern=EVENTS_FILE)
    pipeline.run_to_completion([start_quality_watch(spark, raw, layout)])
    return hourly_quality(spark.table(layout.table(METRICS)))


def sleigh_work_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Finished stretches of uninterrupted work of every sleigh, from a stream of the log."""
    layout = pipeline.new_layout(spark, "sessions")
    raw = stream_path(spark, folder, name_pattern=EVENTS_FILE)
    pipeline.run_to_completion([start_work_sessions(validated(bronze(raw)), layout)])
    return spark.table(layout.table(SESSIONS))


# --- DuckDB statements of the same queries (tests) ---------------------------

_WHOLE_LOG = f"""log AS (
  SELECT *, false AS later FROM ({valid_sql("delivery_events")})
  UNION ALL SELECT *, true FROM ({valid_sql("delivery_backlog")})),
now AS (
  SELECT * FROM log
  QUALIFY row_number() OVER (PARTITION BY route_id, stop_index ORDER BY delivery_timestamp DESC, committed_at) = 1)"""

APPLY_DELIVERY_CHANGES_SQL = f"""
WITH {_WHOLE_LOG},
seen AS (SELECT route_id, stop_index, count(DISTINCT committed_at) AS reports, bool_and(later) AS added
  FROM log GROUP BY ALL)
SELECT route_id, stop_index, delivery_id, status, num_gifts, delivery_timestamp, committed_at, reports,
  CASE WHEN added THEN 'inserted' WHEN later THEN 'updated' ELSE 'unchanged' END AS change
FROM now JOIN seen USING (route_id, stop_index)
"""

TRACK_SLEIGHS_SQL = f"""
WITH {_WHOLE_LOG},
numbered AS (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY stop_index)
    - row_number() OVER (PARTITION BY route_id, status = 'delayed' ORDER BY stop_index) AS run FROM now),
runs AS (SELECT route_id, count(*) AS n FROM numbered WHERE status = 'delayed' GROUP BY route_id, run),
longest AS (SELECT route_id, max(n) AS longest_delay_run FROM runs GROUP BY route_id)
SELECT route_id, count(*) AS stops, CAST(sum(num_gifts) AS BIGINT) AS gifts,
  CAST(sum(CAST(distance_from_previous_km AS DECIMAL(38,12))) AS DOUBLE) AS distance_km,
  arg_max(city, stop_index) AS last_city, arg_max(latitude, stop_index) AS last_latitude,
  arg_max(longitude, stop_index) AS last_longitude, max(delivery_timestamp) AS last_report,
  count(*) FILTER (WHERE status = 'delayed') AS delayed_stops,
  coalesce(max(longest_delay_run), 0) AS longest_delay_run
FROM now LEFT JOIN longest USING (route_id) GROUP BY route_id
"""

CITY_GIFT_COVERAGE_SQL = f"""
WITH {_WHOLE_LOG},
alike AS (SELECT lower(trim(city)) AS plain, min(city) AS only_city FROM city_directory GROUP BY 1 HAVING count(*) = 1),
placed AS (SELECT n.status, n.num_gifts, coalesce(d.city, a.only_city) AS city FROM now AS n
  LEFT JOIN city_directory AS d ON n.city = d.city LEFT JOIN alike AS a ON lower(trim(n.city)) = a.plain)
SELECT d.city, d.population, count(*) FILTER (WHERE status = 'delivered') AS delivered,
  count(*) FILTER (WHERE status = 'delayed') AS delayed, count(*) FILTER (WHERE status = 'en_route') AS en_route,
  CAST(coalesce(sum(num_gifts) FILTER (WHERE status = 'delivered'), 0) AS BIGINT) AS gifts,
  coalesce(sum(num_gifts) FILTER (WHERE status = 'delivered'), 0) * 1000.0 / nullif(d.population, 0) AS gifts_per_1000
FROM city_directory AS d LEFT JOIN placed AS p ON d.city = p.city GROUP BY d.city, d.population
"""

LATE_DROPS_BY_WINDOW_SQL = f"""
WITH valid AS ({valid_sql("delivery_events")}),
hours AS (SELECT date_trunc('hour', committed_at) AS hour, max(delivery_timestamp) AS newest FROM valid GROUP BY 1),
marks AS (SELECT hour, max(newest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - INTERVAL '5 minutes' AS mark FROM hours)
SELECT date_trunc('minute', delivery_timestamp) AS window_start, count(*) AS total_rows,
  count(*) FILTER (WHERE date_trunc('minute', delivery_timestamp) + INTERVAL '1 minute' <= mark) AS dropped_rows
FROM valid JOIN marks ON date_trunc('hour', committed_at) = hour GROUP BY 1
"""

FILL_MISSING_WEATHER_SQL = f"""
WITH valid AS (SELECT *, lower(trim(city)) AS place FROM ({valid_sql("delivery_events")})),
reports AS (SELECT place, delivery_timestamp AS at, min(weather_condition) AS weather FROM valid
  WHERE trim(weather_condition) <> '' GROUP BY ALL),
filled AS (SELECT v.* REPLACE (CASE WHEN trim(weather_condition) <> '' THEN weather_condition ELSE r.weather END AS weather_condition),
    CASE WHEN trim(weather_condition) <> '' THEN delivery_timestamp ELSE r.at END AS weather_as_of
  FROM valid AS v ASOF LEFT JOIN reports AS r ON v.place = r.place AND v.delivery_timestamp > r.at)
SELECT route_id, stop_index, committed_at, delivery_timestamp, weather_condition, weather_as_of,
  delivery_time_seconds / CAST(CASE weather_condition WHEN 'Cloudy' THEN 0.95 WHEN 'Foggy' THEN 0.85
    WHEN 'Snowy' THEN 0.75 ELSE 1.0 END AS DOUBLE) AS adjusted_delivery_time_seconds
FROM filled
"""

STREAM_QUALITY_METRICS_SQL = f"""
WITH checked AS (SELECT date_trunc('hour', CAST(committed_at AS TIMESTAMP)) AS commit_hour,
    unnest([
      {{'rule': 'valid_delivery_id', 'ok': delivery_id IS NOT NULL}},
      {{'rule': 'valid_timestamp', 'ok': regexp_full_match("timestamp", '{ISO_EVENT_TIME_RE2}')
        AND TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) IS NOT NULL}},
      {{'rule': 'valid_status', 'ok': status IN ('en_route', 'delivered', 'delayed')}},
      {{'rule': 'valid_coordinates', 'ok': latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180}},
      {{'rule': 'positive_gifts', 'ok': num_gifts > 0}}], recursive := true)
  FROM delivery_events)
SELECT commit_hour, rule, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE ok IS NOT TRUE) AS failed,
  count(*) FILTER (WHERE ok) * 100.0 / count(*) AS pass_rate_pct
FROM checked GROUP BY ALL
"""

SLEIGH_WORK_SESSIONS_SQL = f"""
WITH valid AS ({valid_sql("delivery_events")}),
cut AS (SELECT *, coalesce(delivery_timestamp > lag(delivery_timestamp) OVER route + INTERVAL '5 minutes', true) AS starts
  FROM valid WINDOW route AS (PARTITION BY route_id ORDER BY delivery_timestamp)),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY route_id ORDER BY delivery_timestamp, starts DESC
    ROWS UNBOUNDED PRECEDING) AS session FROM cut)
SELECT route_id, min(delivery_timestamp) AS session_start, max(delivery_timestamp) AS session_end, count(*) AS reports,
  CAST(sum(num_gifts) AS BIGINT) AS gifts, count(*) FILTER (WHERE status = 'delayed') AS delayed
FROM numbered GROUP BY route_id, session
HAVING max(delivery_timestamp) <= (SELECT max(delivery_timestamp) FROM valid) - INTERVAL '10 minutes'
"""
