"""Tumbling event-time windows and the five gold roll-ups.

Each gold table is a specification (window size, grouping keys, measures)
of one ``tumble`` operator.  The same specification runs as a batch
aggregation or as a watermarked streaming aggregation in append mode.
Batch and stream differ only in exact distinct counts: batch uses
``count_distinct`` (Catalyst rewrites it into a partial aggregation), a
stream keeps ``collect_set`` per window, since Spark refuses distinct
aggregates on streams.  Sums and means of double columns are taken in
decimal, so totals are exact and independent of partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..functions.timecols import as_timedelta, latest_micros, micros_literal
from ..session import cut_lineage

EVENT_TIME = "delivery_timestamp"
EXACT_DECIMAL = "decimal(38,12)"
WATERMARK_DELAY = "5 minutes"


def distinct_count(col: str, streaming: bool) -> Column:
    """Exact number of distinct non-NULL values of ``col``."""
    if streaming:
        return F.size(F.collect_set(col)).cast("long")
    return F.count_distinct(F.col(col)).cast("long")


def _n() -> Column:
    return F.count(F.lit(1))


def exact_sum(col: str) -> Column:
    """Sum of a double column computed in decimal, so it does not depend on row order.

    A double sum changes in its last bits with partitioning, which flips half-up
    rounding of totals such as 86903.05 km; the decimal sum is exact and
    identical on every run.  NULLs are skipped; all NULL gives NULL.
    """
    return F.sum(F.col(col).cast(EXACT_DECIMAL)).cast("double")


def exact_avg(col: str) -> Column:
    """Mean of a double column computed in decimal (order-independent); NULLs skipped."""
    return F.avg(F.col(col).cast(EXACT_DECIMAL)).cast("double")


def _sum_long(col: str) -> Column:
    return F.sum(col).cast("long")


@dataclass(frozen=True)
class GoldTable:
    """A windowed roll-up: table name, window size, grouping keys and measures."""

    name: str
    size: str
    keys: tuple[str, ...]
    measures: Callable[[bool], list[Column]]


def _summary(streaming: bool) -> list[Column]:
    n = _n()
    return [
        n.alias("total_deliveries"),
        _sum_long("num_gifts").alias("total_gifts_delivered"),
        _sum_long("is_delivered").alias("successful_deliveries"),
        _sum_long("is_delayed").alias("delayed_deliveries"),
        _sum_long("is_en_route").alias("en_route_deliveries"),
        percent(F.sum("is_delivered"), n).alias("completion_percentage"),
        percent(F.sum("is_delayed"), n).alias("delay_rate_percentage"),
        F.avg("delivery_time_seconds").alias("avg_delivery_time_seconds"),
        exact_avg("adjusted_delivery_time_seconds").alias("avg_adjusted_delivery_time_seconds"),
        exact_avg("distance_from_previous_km").alias("avg_distance_km"),
        exact_avg("reindeer_speed_kmh").alias("avg_reindeer_speed_kmh"),
        exact_avg("magic_level").alias("avg_magic_level"),
        F.max("delivery_time_seconds").alias("max_delivery_time_seconds"),
        F.min("delivery_time_seconds").alias("min_delivery_time_seconds"),
        exact_sum("distance_from_previous_km").alias("total_distance_traveled_km"),
        distinct_count("region", streaming).alias("unique_regions_visited"),
        distinct_count("country", streaming).alias("unique_countries_visited"),
        distinct_count("city", streaming).alias("unique_cities_visited"),
    ]


def _by_region(streaming: bool) -> list[Column]:
    n = _n()
    return [
        n.alias("total_deliveries"),
        _sum_long("num_gifts").alias("total_gifts"),
        _sum_long("is_delivered").alias("successful_deliveries"),
        _sum_long("is_delayed").alias("delayed_deliveries"),
        percent(F.sum("is_delivered"), n).alias("success_rate_percentage"),
        F.avg("delivery_time_seconds").alias("avg_delivery_time"),
        exact_avg("magic_level").alias("avg_magic_level"),
        exact_sum("distance_from_previous_km").alias("total_distance_km"),
        distinct_count("country", streaming).alias("countries_in_region"),
        distinct_count("city", streaming).alias("cities_visited"),
    ]


def _by_gift_type(streaming: bool) -> list[Column]:
    n = _n()
    return [
        n.alias("total_deliveries"),
        _sum_long("num_gifts").alias("total_gifts"),
        _sum_long("is_delivered").alias("successful_deliveries"),
        percent(F.sum("is_delivered"), n).alias("success_rate_percentage"),
        F.avg("delivery_time_seconds").alias("avg_delivery_time"),
        exact_avg("adjusted_delivery_time_seconds").alias("avg_adjusted_delivery_time"),
        F.max("delivery_time_seconds").alias("max_delivery_time"),
        F.min("delivery_time_seconds").alias("min_delivery_time"),
    ]


def _weather_count(condition: str) -> Column:
    return F.count_if(F.col("weather_condition") == condition).cast("long")


def _overall_progress(streaming: bool) -> list[Column]:
    n = _n()
    return [
        n.alias("period_deliveries"),
        _sum_long("num_gifts").alias("period_gifts"),
        _sum_long("is_delivered").alias("period_successful"),
        _sum_long("is_delayed").alias("period_delayed"),
        _sum_long("is_en_route").alias("period_en_route"),
        percent(F.sum("is_delivered"), n).alias("success_rate_percentage"),
        percent(F.sum("is_delayed"), n).alias("delay_rate_percentage"),
        F.avg("delivery_time_seconds").alias("avg_time_to_delivery"),
        (F.avg("delivery_time_seconds") / F.lit(60.0)).alias("avg_time_to_delivery_minutes"),
        exact_sum("distance_from_previous_km").alias("period_distance_km"),
        exact_avg("reindeer_speed_kmh").alias("avg_reindeer_speed"),
        exact_avg("magic_level").alias("avg_magic_level"),
        _weather_count("Clear").alias("clear_weather_count"),
        _weather_count("Snowy").alias("snowy_weather_count"),
        _weather_count("Foggy").alias("foggy_weather_count"),
        _weather_count("Cloudy").alias("cloudy_weather_count"),
    ]


def _top_cities(streaming: bool) -> list[Column]:
    return [
        _n().alias("total_deliveries"),
        _sum_long("num_gifts").alias("total_gifts"),
        _sum_long("is_delivered").alias("successful_deliveries"),
        F.avg("delivery_time_seconds").alias("avg_delivery_time"),
    ]


SUMMARY_REALTIME = GoldTable("gold_delivery_summary_realtime", "1 minute", (), _summary)
BY_REGION = GoldTable("gold_delivery_by_region", "5 minutes", ("region",), _by_region)
BY_GIFT_TYPE = GoldTable("gold_delivery_by_gift_type", "5 minutes", ("gift_type",), _by_gift_type)
OVERALL_PROGRESS = GoldTable("gold_overall_progress", "10 minutes", (), _overall_progress)
TOP_CITIES = GoldTable(
    "gold_top_cities", "15 minutes", ("city", "country", "region"), _top_cities
)

GOLD_TABLES = [SUMMARY_REALTIME, BY_REGION, BY_GIFT_TYPE, OVERALL_PROGRESS, TOP_CITIES]


def tumble(
    df: DataFrame,
    size: str,
    keys: tuple[str, ...] | list[str],
    measures: list[Column],
    time_col: str = EVENT_TIME,
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """Group rows into epoch-aligned, half-open tumbling windows (and keys).

    Output starts with ``window_start``, ``window_end`` and the keys, followed
    by the measures and then ``extra``: further columns computed over the
    grouped rows (stamps, window functions over the aggregated rows).  An
    empty window produces no row.
    """
    grouped = df.groupBy(F.window(time_col, size).alias("window"), *keys).agg(*measures)
    names = [c for c in grouped.columns if c != "window" and c not in keys]
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        *names,
        *extra,
    )


def gold(silver: DataFrame, table: GoldTable, delay: str = WATERMARK_DELAY) -> DataFrame:
    """A gold roll-up of silver rows, batch or streaming, stamped with ``calculated_at``.

    On a stream the event time is watermarked by ``delay`` so append mode
    emits each window once it has closed, and drops rows arriving after that.
    A batch roll-up keeps every window, open ones included.
    """
    streaming = silver.isStreaming
    source = silver.withWatermark(EVENT_TIME, delay) if streaming else silver
    stamp = F.current_timestamp().alias("calculated_at")
    return tumble(source, table.size, table.keys, table.measures(streaming), extra=(stamp,))


def closed_windows(
    rolled: DataFrame, max_event_micros: int | None, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Windows a finished append-mode stream would have emitted, given its newest event time.

    Keeps windows ending at or before the greatest event time minus ``delay``;
    nothing when there was no input.
    """
    if max_event_micros is None:
        return rolled.filter(F.lit(False))
    cutoff = max_event_micros - int(as_timedelta(delay) / dt.timedelta(microseconds=1))
    return rolled.filter(F.col("window_end") <= micros_literal(cutoff))


def gold_batch(
    silver: DataFrame, table: GoldTable, delay: str = WATERMARK_DELAY, columns: list[str] | None = None
) -> DataFrame:
    """Batch equivalent of the finished gold stream: closed windows only, no row late.

    The roll-up, one row per window and key, is written once; the newest event
    time and everything that a query derives from the table come from that
    copy, so silver is read once and no task sees all rows of the table.
    ``columns`` names the measures that are wanted; others are not computed.
    """
    measures = table.measures(False) + [F.max(EVENT_TIME).alias("_newest_event")]
    stamp = F.current_timestamp().alias("calculated_at")
    rolled = tumble(silver, table.size, table.keys, measures, extra=(stamp,))
    if columns is not None:
        rolled = rolled.select("window_start", "window_end", *table.keys, *columns, "_newest_event")
    rolled = cut_lineage(rolled)
    return closed_windows(rolled.drop("_newest_event"), latest_micros(rolled, "_newest_event"), delay)
