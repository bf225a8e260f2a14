"""Predicting how long a stop takes from the medians of earlier ones.

Medians withstand damaged durations such as 0 or several days.  A stop takes the median of the finest
group that has enough earlier stops, and else that of a coarser one.  Durations are whole seconds,
so the groups are kept as histograms, which stay small whatever the number of stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

DURATION = "delivery_time_seconds"

#: Groupings from fine to coarse, all known before a stop is served.
LEVELS = [["gift_type", "weather_condition"], ["gift_type"], []]

#: Earlier stops that a group needs for its median to be used.
ENOUGH = 200


def duration_medians(served: DataFrame, levels: list[list[str]] | None = None, enough: int = ENOUGH) -> list[DataFrame]:
    """The median duration of each group, one table per level; the last level takes groups of any size."""
    levels = LEVELS if levels is None else levels
    columns = sorted({c for level in levels for c in level})
    histogram = served.where(F.col(DURATION).isNotNull()).groupBy(*columns, DURATION).agg(F.count(F.lit(1)).alias("n"))
    histogram = cut_lineage(histogram)
    tables = []
    for level in levels:
        # One row per duration first, so that a group's median weighs few values.
        merged = histogram.groupBy(*level, DURATION).agg(F.sum("n").alias("n"))
        median = merged.groupBy(*level).agg(F.percentile(DURATION, 0.5, F.col("n")).alias("_median"), F.sum("n").alias("_n"))
        tables.append(median.where(F.col("_n") >= (1 if level == levels[-1] else enough)).drop("_n"))
    return tables


def predict_durations(stops: DataFrame, medians: list[DataFrame]) -> DataFrame:
    """``stops`` with ``predicted_seconds``: never negative, and NULL only if nothing was learned."""
    found = []
    for i, table in enumerate(medians):
        level = [c for c in table.columns if c != "_median"]
        renamed = table.select(*[F.col(c).alias(f"_{i}_{c}") for c in level], F.col("_median").alias(f"_median_{i}"))
        same = F.lit(True)
        for c in level:
            same = same & stops[c].eqNullSafe(renamed[f"_{i}_{c}"])
        stops = stops.join(F.broadcast(renamed), same, "left") if level else stops.withColumn(
            f"_median_{i}", F.lit((table.first() or [None])[0]).cast("double")
        )
        found.append(f"_median_{i}")
    median = F.coalesce(*found)
    predicted = stops.withColumn("predicted_seconds", F.when(median < 0, 0.0).otherwise(median))
    return predicted.select([c for c in predicted.columns if not c.startswith("_")])
