"""Data-quality jobs: rule report, quarantine, source audit and warn-mode silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from ..operators.enrich import refine_warn_only
from ..operators.quality import delivery_rules, quality_report, quarantine, source_audit
from ..session import run_dir
from ..sources.tables import ensure_schema, write_table
from . import common
from .layer_sql import ISO_EVENT_TIME_RE2


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Passed, failed and pass rate of each silver rule over the raw log."""
    return quality_report(common.source(spark, folder), delivery_rules())


def quarantine_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected raw rows, with the rules they fail, to their own table."""
    rejected = quarantine(common.source(spark, folder), delivery_rules())
    base = run_dir(spark, "quarantine")
    schema = "quarantine_" + base.rsplit("-", 1)[-1]
    ensure_schema(spark, schema)
    return write_table(
        rejected,
        f"`{schema}`.`quarantine_deliveries`",
        f"{base}/quarantine_deliveries",
        comment="Raw delivery rows rejected by the silver rules, with the rules they fail",
        properties={"quality": "quarantine"},
    )


def source_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, NULL ids, and statuses present but outside the allowed set (one row)."""
    return source_audit(common.source(spark, folder))


def refine_silver_warn_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Warn-mode silver: every row kept."""
    return refine_silver_counted(spark, folder)[0]


def refine_silver_counted(spark: SparkSession, folder: str) -> tuple[DataFrame, Observation]:
    """Warn-mode silver and, once it has run, how many rows break each rule (``observation.get``)."""
    return refine_warn_only(common.source(spark, folder))


# --- DuckDB statements of the same queries (tests) ---------------------------

_RULES_SQL = f"""
SELECT coalesce(delivery_id IS NOT NULL, false) AS valid_delivery_id,
  coalesce(regexp_full_match("timestamp", '{ISO_EVENT_TIME_RE2}')
           AND TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS valid_timestamp,
  coalesce(status IN ('en_route', 'delivered', 'delayed'), false) AS valid_status,
  coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid_coordinates,
  coalesce(num_gifts > 0, false) AS positive_gifts
FROM delivery_events
"""

QUALITY_REPORT_SQL = f"""
WITH rules AS ({_RULES_SQL}),
flags AS (SELECT *, valid_delivery_id AND valid_timestamp AND valid_status AND valid_coordinates
                    AND positive_gifts AS all_rules FROM rules),
long AS (UNPIVOT flags ON valid_delivery_id, valid_timestamp, valid_status, valid_coordinates,
         positive_gifts, all_rules INTO NAME rule VALUE ok)
SELECT rule, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
  count(*) FILTER (WHERE ok) * 100.0 / count(*) AS pass_rate_pct
FROM long GROUP BY rule
"""

SOURCE_AUDIT_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE delivery_id IS NULL) AS null_delivery_ids,
  count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('en_route', 'delivered', 'delayed')) AS invalid_status
FROM delivery_events
"""
