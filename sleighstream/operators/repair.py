"""Correcting a stored gold table once rows are in that its stream dropped as late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import latest_micros
from ..session import cut_lineage
from .audits import broadcast_if_small
from .rollups import EVENT_TIME, GoldTable, closed_windows, gold


def repaired_windows(stored: DataFrame, silver: DataFrame, table: GoldTable) -> DataFrame:
    """The gold table as all rows of ``silver`` make it, with what was stored of it kept where it was right.

    ``table`` must have no keys besides its window and a column ``total_deliveries``.  Rows are only ever
    added to a log, so a window needs correction just when it has more rows than were counted.  A light
    count finds those windows, and only their rows are rolled up again.  The result has two more columns:
    ``stored_deliveries``, 0 for new windows, and ``change``: ``added``, ``corrected`` or ``unchanged``.
    """
    window = F.window(EVENT_TIME, table.size)["start"]
    counted = silver.groupBy(window.alias("window_start")).agg(F.count(F.lit(1)).alias("_now"), F.max(EVENT_TIME).alias("_newest"))
    counted = cut_lineage(counted.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {table.size}")))
    closed = closed_windows(counted, latest_micros(counted, "_newest"))
    before = stored.select("window_start", F.col("total_deliveries").alias("_before"))
    wrong = closed.join(before, "window_start", "left").where(F.coalesce("_before", F.lit(0)) < F.col("_now"))
    wrong = cut_lineage(wrong.select("window_start", F.coalesce("_before", F.lit(0)).alias("stored_deliveries")))

    wrong = broadcast_if_small(wrong)  # a row for each window, so silver's rows stay where they are
    affected = silver.withColumn("window_start", window).join(wrong, "window_start", "left_semi").drop("window_start")
    change = F.when(F.col("stored_deliveries") == 0, "added").otherwise("corrected")
    corrected = gold(affected, table).join(wrong, "window_start").withColumn("change", change)
    right = stored.join(wrong, "window_start", "left_anti")
    right = right.withColumns({"stored_deliveries": F.col("total_deliveries"), "change": F.lit("unchanged")})
    return right.unionByName(corrected)
