"""The network of route legs between cities, and how central each city is in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .places import with_known_city
from .routes import route_stops
from .sequence import previous_values

DAMPING = 0.85


def city_legs(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """(origin, target, legs): how often routes lead straight from one city of the directory to another.

    Stops in unknown cities are skipped: a leg leads to the route's next stop in a known one.
    Legs within a city don't count.
    """
    stops = with_known_city(cut_lineage(route_stops(raw)), directory).where(F.col("known_city").isNotNull())
    stops = stops.select("route_id", "stop_index", F.col("known_city").alias("city"))
    legs = previous_values(stops, "route_id", ["stop_index"], ["city"])
    legs = legs.where(F.col("prev_city") != F.col("city"))
    return legs.groupBy(F.col("prev_city").alias("origin"), F.col("city").alias("target")).agg(F.count(F.lit(1)).alias("legs"))


def hub_scores(nodes: DataFrame, legs: DataFrame, tolerance: float = 1e-5, damping: float = DAMPING, most: int = 200) -> DataFrame:
    """The share of time that a traveller spends in each city who follows legs at random.

    At each step the traveller takes one of the city's legs, with chance 1 - ``damping`` or without
    legs to take any city at all.  ``nodes`` has one column with all cities, each once; the scores sum to 1.
    Passes over the legs go on until no score can be off by more than ``tolerance`` of itself.
    """
    (name,) = nodes.columns
    total = nodes.count()
    if not total:
        return nodes.withColumn("score", F.lit(0.0))
    leaving = legs.groupBy("origin").agg(F.sum("legs").alias("_out"))
    links = cut_lineage(legs.join(leaving, "origin").select(F.col("origin").alias(name), "target", (F.col("legs") / F.col("_out")).alias("_part")))
    ends = nodes.join(leaving.withColumnRenamed("origin", name), name, "left_anti").withColumn("_end", F.lit(True))
    scores = cut_lineage(nodes.join(ends, name, "left").withColumn("score", F.lit(1.0 / total)))
    for _ in range(most):
        idle = scores.where("_end").agg(F.sum("score")).first()[0] or 0.0
        base = (1 - damping + damping * idle) / total
        moved = scores.join(links, name).groupBy(F.col("target").alias(name)).agg(F.sum(F.col("score") * F.col("_part")).alias("_moved"))
        step = scores.join(moved, name, "left")
        step = step.select(name, "_end", (base + damping * F.coalesce("_moved", F.lit(0.0))).alias("_next"), "score")
        step = cut_lineage(step)
        # All later steps together change the scores by no more than this, and none is below base.
        change = step.agg(F.sum(F.abs(F.col("_next") - F.col("score")))).first()[0]
        scores = step.select(name, "_end", F.col("_next").alias("score"))
        if change * damping / (1 - damping) <= tolerance * (1 - damping) / total:
            break
    return scores.select(name, "score")


def route_network_hubs(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Every city of the directory with the legs that leave and reach it and its score as a hub."""
    legs = cut_lineage(city_legs(raw, directory))
    cities = directory.select("city")
    scores = hub_scores(cities, legs)
    leaving = legs.groupBy(F.col("origin").alias("city")).agg(F.sum("legs").alias("legs_out"))
    reaching = legs.groupBy(F.col("target").alias("city")).agg(F.sum("legs").alias("legs_in"))
    joined = scores.join(leaving, "city", "left").join(reaching, "city", "left")
    return joined.select("city", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("legs_out", "legs_in")], "score")
