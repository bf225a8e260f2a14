"""Finding the directory's city for city names as they were reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .audits import broadcast_if_small


def plain_name(text: str) -> Column:
    """A name in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def with_known_city(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with ``known_city``: the directory's city that their ``city`` names, or NULL.

    A city of exactly that name goes first; else the only one whose name differs just in case and
    surrounding spaces.  Names are matched once each, however many rows have them.  ``rows`` is read
    twice, so it should be a written or checkpointed table, or cheap.
    """
    names = rows.select("city").distinct().withColumn("_plain", plain_name("city"))
    exact = directory.select("city", F.col("city").alias("_exact"))
    alike = directory.groupBy(plain_name("city").alias("_plain")).agg(F.count(F.lit(1)).alias("_n"), F.min("city").alias("_alike"))
    matched = names.join(exact, "city", "left").join(alike.where("_n = 1"), "_plain", "left")
    known = matched.select("city", F.coalesce("_exact", "_alike").alias("known_city")).where(F.col("known_city").isNotNull())
    return rows.join(broadcast_if_small(cut_lineage(known)), "city", "left")
