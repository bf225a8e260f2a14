"""Reports on running streams and on the health of the layer tables."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PROGRESS_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("id", StringType()),
        StructField("run_id", StringType()),
        StructField("is_active", BooleanType()),
        StructField("message", StringType()),
        StructField("is_data_available", BooleanType()),
        StructField("is_trigger_active", BooleanType()),
        StructField("last_batch_id", LongType()),
        StructField("batches_reported", LongType()),
        StructField("last_input_rows", LongType()),
        StructField("recent_input_rows", LongType()),
        StructField("input_rows_per_second", DoubleType()),
        StructField("processed_rows_per_second", DoubleType()),
        StructField("watermark", StringType()),
        StructField("state_rows", LongType()),
        StructField("rows_dropped_by_watermark", LongType()),
    ]
)

HEALTH_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("row_count", LongType()),
        StructField("state", StringType()),
    ]
)


def _num(value, kind=float):
    try:
        return None if value is None else kind(value)
    except (TypeError, ValueError):
        return None


def late_rows(query) -> int:
    """Rows a stateful stream dropped as late, summed over its recent progress reports."""
    return sum(
        int(op.get("numRowsDroppedByWatermark", 0) or 0)
        for p in query.recentProgress
        for op in (p.get("stateOperators") or [])
    )


def stream_progress(spark: SparkSession, name_prefix: str | None = None) -> DataFrame:
    """Name, status and recent progress of the active streams (one row per stream).

    The report is built from the query handles' status and recent progress
    kept by Spark, so its size is bounded by the number of running streams.
    """
    rows = []
    for q in spark.streams.active:
        if name_prefix and not (q.name or "").startswith(name_prefix):
            continue
        status = q.status
        recent = q.recentProgress
        last = recent[-1] if recent else {}
        state_rows = sum(op.get("numRowsTotal", 0) for op in last.get("stateOperators", []) or [])
        rows.append(
            (
                q.name,
                str(q.id),
                str(q.runId),
                q.isActive,
                status.get("message"),
                status.get("isDataAvailable"),
                status.get("isTriggerActive"),
                _num(last.get("batchId"), int),
                len(recent),
                _num(last.get("numInputRows"), int),
                sum(int(p.get("numInputRows", 0)) for p in recent),
                _num(last.get("inputRowsPerSecond")),
                _num(last.get("processedRowsPerSecond")),
                (last.get("eventTime") or {}).get("watermark"),
                state_rows if last else None,
                late_rows(q),
            )
        )
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def layer_health(spark: SparkSession, layers: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Row count and state of each layer: ok above 0 rows, warning at 0, error if unreadable.

    A layer that cannot be read is reported and the check goes on with the next.
    """
    rows = []
    for name, load in layers.items():
        try:
            count = load().count()
        except Exception:
            rows.append((name, None, "error"))
            continue
        rows.append((name, count, "ok" if count > 0 else "warning"))
    return spark.createDataFrame(rows, HEALTH_SCHEMA)
