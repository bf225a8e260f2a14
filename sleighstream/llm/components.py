"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sleighstream.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that isn't its component's smallest node.

    Links are turned towards smaller neighbours, in two alternating steps,
    until each component is a star around its smallest node.  The number of passes grows
    with the logarithm of a component's size.  Only minima are grouped, so a node with
    very many links is no burden.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        links = cut_lineage(small.distinct())
        nodes = links.agg(F.count(F.lit(1)).alias("links"), F.countDistinct("a").alias("nodes")).first()
        if nodes["links"] == nodes["nodes"] and links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


#: Classes that may be sent to every task, at most.
MOST_SENT = 4096


def join_classes(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their class; ``classes`` has one row for each value of ``key``.

    ``n`` is the number of rows in each class.  Classes with more than one in
    ``MOST_SENT`` of all rows can't be many; they go to every task, so that their rows
    stay where they are.  The others are joined by a shuffle.  Both
    tables are read twice, so they should be checkpointed or written ones.
    """
    total = classes.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") * MOST_SENT > total
    sent, rest = F.broadcast(classes.where(large).drop("n")), classes.where(~large).drop("n")
    spread = rows.join(F.broadcast(classes.where(large).select(key)), key, "left_anti")
    return rows.join(sent, key).unionByName(spread.join(rest, key))
