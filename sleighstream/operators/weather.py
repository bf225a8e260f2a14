"""Filling in what a row lacks from the latest earlier row of the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .enrich import weather_factor
from .places import plain_name
from .rollups import EVENT_TIME


def latest_earlier(rows: DataFrame, reports: DataFrame, key: str, time: str, value: str, slot: str = "10 minutes") -> DataFrame:
    """``rows`` with ``found`` and ``found_at``: the newest report of the same key strictly before the row.

    ``reports`` holds (key, time, value), at most one row per key and time.  Time is cut into
    slots, so that a key with very many rows is spread over tasks.  Within a slot rows and
    reports are merged in time order; the last report of each slot is carried on to later ones.
    Rows whose key is NULL find nothing.
    """
    marked = rows.withColumns({"_report": F.lit(None).cast("string"), "_kind": F.lit(0)})
    both = marked.unionByName(
        reports.select(F.col(key), F.col(time), F.col(value).alias("_report"), F.lit(1).alias("_kind")), allowMissingColumns=True
    )
    both = both.withColumn("_slot", F.window(time, slot)["start"])
    report = F.when(F.col("_kind") == 1, F.struct(F.col(time).alias("at"), F.col("_report").alias("value")))
    # At equal times rows come before reports, so a row never finds a report of its own time.
    until_now = Window.partitionBy(key, "_slot").orderBy(time, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("_own", F.last(report, ignorenulls=True).over(until_now)).where("_kind = 0")

    slot_start = F.window(time, slot)["start"].alias("_slot")
    ends = reports.groupBy(key, slot_start).agg(F.max(F.struct(F.col(time).alias("at"), F.col(value).alias("value"))).alias("_end"))
    wanted = rows.select(key, slot_start).distinct().withColumn("_end", F.lit(None).cast(ends.schema["_end"].dataType))
    # One row per key and slot: the newest end of a slot before this one.
    ends = ends.unionByName(wanted).groupBy(key, "_slot").agg(F.max("_end").alias("_end"))
    before = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_slot", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    joined = both.join(carried, [key, "_slot"], "left")
    latest = F.coalesce("_own", "_carried")
    return joined.select(*[joined[c] for c in rows.columns], latest["value"].alias("found"), latest["at"].alias("found_at"))


def fill_missing_weather(valid: DataFrame, slot: str = "10 minutes") -> DataFrame:
    """Every validated row with its weather, or else the latest earlier one reported from its city.

    Weather is missing if it is NULL or white space.  Cities are the same if they differ only in
    case and surrounding spaces.  Of several reports at one time the first in code point order counts.
    Filled values are never passed on.  The duration is adjusted to the weather returned.
    """
    columns = ["route_id", "stop_index", "committed_at", EVENT_TIME]
    rows = valid.select(*columns, "delivery_time_seconds", "weather_condition", plain_name("city").alias("_city"))
    known = plain_name("weather_condition") != ""
    present = rows.where(known).withColumn("weather_as_of", F.col(EVENT_TIME))
    reports = rows.where(known).groupBy("_city", EVENT_TIME).agg(F.min("weather_condition").alias("weather_condition"))
    missing = rows.where(~F.coalesce(known, F.lit(False))).drop("weather_condition")
    filled = latest_earlier(missing, reports, "_city", EVENT_TIME, "weather_condition", slot)
    filled = filled.withColumnsRenamed({"found": "weather_condition", "found_at": "weather_as_of"})
    adjusted = F.col("delivery_time_seconds").cast("double") / weather_factor(F.col("weather_condition"))
    return present.unionByName(filled).select(
        *columns, "weather_condition", "weather_as_of", adjusted.alias("adjusted_delivery_time_seconds")
    )
