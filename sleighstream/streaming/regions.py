"""A pipeline of its own for each region, over one shared source log.

Every region has its own tables and checkpoints, so its windows close by its own newest event, and new
rows of one region leave all others' tables alone.
"""

from __future__ import annotations

import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rollups import GOLD_TABLES
from ..session import configure
from .pipeline import Layout, layer_counts, run_to_completion, start_bronze, start_gold, start_silver


# State stores of each region's gold tables.  A region has a part of the rows only, and all regions run at once.
STATE_STORES = 2


def region_layout(base: Layout, region: str) -> Layout:
    """Where a region keeps its tables.  Regions that differ in case or spaces only have different places."""
    name = "".join(c if c.isascii() and c.isalnum() else "_" for c in region.lower())
    name = f"{name}_{zlib.crc32(region.encode()):08x}"
    return Layout(f"{base.base}/{name}", f"{base.schema}_{name}", base.catalog)


def run_regional_pipelines(
    spark: SparkSession, source: str, base: Layout, regions: list[str], name_pattern: str | None = None
) -> DataFrame:
    """Bring all regions' layers up to date with the source log and return (region, table_name, row_count).

    A layer of all regions runs at the same time, and is finished before the next starts.
    """
    configure(spark)
    layouts = {region: region_layout(base, region) for region in regions}
    run_to_completion([
        start_bronze(spark, source, layout, name_pattern=name_pattern, only=F.col("region") == region) for region, layout in layouts.items()
    ])
    run_to_completion([start_silver(spark, layout) for layout in layouts.values()])
    run_to_completion([start_gold(spark, layout, table, state_stores=STATE_STORES) for layout in layouts.values() for table in GOLD_TABLES])
    counts = [layer_counts(spark, layout).select(F.lit(region).alias("region"), "*") for region, layout in layouts.items()]
    empty = spark.createDataFrame([], "region string, table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts, empty)
