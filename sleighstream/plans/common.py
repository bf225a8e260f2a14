"""Loading the delivery tables and the layers every job builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import refine
from ..operators.rollups import GoldTable, gold_batch
from ..session import configure
from ..sources.log import read_table


def source(spark: SparkSession, folder: str, table: str = "delivery_events") -> DataFrame:
    """A table of the delivery folder, with the session configured for the jobs."""
    configure(spark)
    return read_table(spark, folder, table)


def silver(spark: SparkSession, folder: str, table: str = "delivery_events") -> DataFrame:
    """Validated, enriched rows of a source-log table."""
    return refine(source(spark, folder, table))


def gold(spark: SparkSession, folder: str, table: GoldTable, *columns: str) -> DataFrame:
    """A gold roll-up as the finished stream leaves it (closed windows only), with all or just some measures."""
    return gold_batch(silver(spark, folder), table, columns=list(columns) or None)
