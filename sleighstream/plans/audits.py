"""Audit jobs over the source log: repeated ids, reference mismatches, route
distances, lateness, status changes and approximate distinct ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.audits import (
    approx_unique_per_window,
    city_reference_mismatches,
    duplicate_id_report,
    late_arrival_audit,
    status_transitions,
)
from ..operators.enrich import refine, validated
from ..operators.routes import route_distance_mismatches, route_leg_distances
from ..schema import SOURCE_COLUMNS
from . import common
from .layer_sql import SILVER_SQL, silver_sql


def duplicate_id_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery ids occurring in at least two raw rows."""
    return duplicate_id_report(common.source(spark, folder))


def city_reference_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose place attributes disagree with the city directory."""
    return city_reference_mismatches(
        common.source(spark, folder), common.source(spark, folder, "city_directory")
    )


def route_leg_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle length of every route leg from the stops' stored coordinates."""
    return route_leg_distances(common.source(spark, folder))


def route_distance_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stops whose reported distance differs from the recomputed leg by more than the tolerance."""
    return route_distance_mismatches(common.source(spark, folder))


def late_arrival_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, validated rows and those a commit-by-commit stream would drop as late."""
    return late_arrival_audit(validated(common.source(spark, folder)))


def status_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes across the whole log: the main table and the late backlog."""
    raw = common.source(spark, folder, "delivery_events").unionByName(
        common.source(spark, folder, "delivery_backlog")
    )
    return status_transitions(refine(raw), raw)


def approx_unique_deliveries_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ``key`` values per window, from mergeable HLL sketches."""
    return approx_unique_per_window(common.silver(spark, folder))


# --- DuckDB statements of the same queries (tests) ---------------------------

_ALL_COLUMNS = ", ".join(f'"{c}"' for c in SOURCE_COLUMNS)

DUPLICATE_ID_REPORT_SQL = f"""
SELECT delivery_id, count(*) AS occurrences, count(DISTINCT ({_ALL_COLUMNS})) AS distinct_versions,
  count(DISTINCT status) AS distinct_statuses,
  CAST(min(committed_at) AS TIMESTAMP) AS first_committed_at,
  CAST(max(committed_at) AS TIMESTAMP) AS last_committed_at
FROM delivery_events WHERE delivery_id IS NOT NULL GROUP BY delivery_id HAVING count(*) >= 2
"""

CITY_REFERENCE_MISMATCHES_SQL = """
SELECT e.route_id, e.stop_index, CAST(e.committed_at AS TIMESTAMP) AS committed_at, e.city,
  CASE WHEN d.city IS NULL THEN 'unknown_city'
       WHEN e.latitude IS NULL OR e.longitude IS NULL OR e.latitude <> d.latitude
            OR e.longitude <> d.longitude THEN 'coordinates_differ'
       WHEN e.country IS DISTINCT FROM d.country OR e.region IS DISTINCT FROM d.region
            OR e.timezone IS DISTINCT FROM d.timezone THEN 'attributes_differ' END AS problem
FROM delivery_events e LEFT JOIN city_directory d ON e.city = d.city
WHERE problem IS NOT NULL
"""

_STOPS_SQL = """
WITH stops AS (
  SELECT route_id, stop_index, s.latitude, s.longitude, s.reported_km FROM (
    SELECT route_id, stop_index,
      arg_min({'latitude': latitude, 'longitude': longitude, 'reported_km': distance_from_previous_km},
              committed_at) AS s
    FROM delivery_events GROUP BY route_id, stop_index)),
paired AS (
  SELECT *, lag(stop_index) OVER w AS prev_stop, lag(latitude) OVER w AS plat,
    lag(longitude) OVER w AS plon
  FROM stops WINDOW w AS (PARTITION BY route_id ORDER BY stop_index)),
legs AS (
  SELECT *, CASE WHEN prev_stop IS NULL THEN 0.0 ELSE CAST(round(CAST(
    2 * 6371.0 * asin(CASE WHEN root > 1.0 THEN 1.0 ELSE root END)
    AS DECIMAL(38,10)), 2) AS DOUBLE) END AS leg_km
  FROM (SELECT *, sqrt(pow(sin(radians(latitude - plat) / 2), 2)
      + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)) AS root
    FROM paired))
"""

ROUTE_LEG_DISTANCES_SQL = _STOPS_SQL + "SELECT route_id, stop_index, latitude, longitude, leg_km FROM legs"

ROUTE_DISTANCE_MISMATCHES_SQL = _STOPS_SQL + """
SELECT route_id, stop_index, reported_km, leg_km FROM legs
WHERE (reported_km IS NULL) <> (leg_km IS NULL) OR round(abs(reported_km - leg_km), 9) > 0.02
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH v AS (
  SELECT e.committed_at, s.delivery_timestamp FROM (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
           THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS ts FROM delivery_events) e,
    LATERAL (SELECT e.ts AS delivery_timestamp) s
  WHERE e.delivery_id IS NOT NULL AND e.ts IS NOT NULL AND e.status IN ('en_route', 'delivered', 'delayed')
    AND e.latitude BETWEEN -90 AND 90 AND e.longitude BETWEEN -180 AND 180 AND e.num_gifts > 0),
commits AS (
  SELECT committed_at, max(delivery_timestamp) AS newest FROM v GROUP BY committed_at),
marks AS (
  SELECT committed_at, max(newest) OVER (ORDER BY committed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - INTERVAL '5 minutes' AS watermark FROM commits)
SELECT time_bucket(INTERVAL '1 minute', v.delivery_timestamp) AS window_start, count(*) AS total_rows,
  CAST(count(*) FILTER (WHERE time_bucket(INTERVAL '1 minute', v.delivery_timestamp) + INTERVAL '1 minute' <= marks.watermark) AS BIGINT) AS late_rows
FROM v JOIN marks USING (committed_at) GROUP BY 1
"""

STATUS_TRANSITIONS_SQL = f"""
WITH s AS (SELECT delivery_id, status, delivery_timestamp FROM ({SILVER_SQL})
           UNION ALL
           SELECT delivery_id, status, delivery_timestamp FROM ({silver_sql('delivery_backlog')})),
p AS (SELECT *, lag(status) OVER w AS from_status, lag(delivery_timestamp) OVER w AS from_time
      FROM s WINDOW w AS (PARTITION BY delivery_id ORDER BY delivery_timestamp, status))
SELECT delivery_id, from_status, from_time, status AS to_status, delivery_timestamp AS to_time
FROM p WHERE from_status IS NOT NULL AND from_status <> status
"""
