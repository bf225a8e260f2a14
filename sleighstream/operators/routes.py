"""Route geometry: stops, great-circle legs and reported-distance checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..session import cut_lineage
from .audits import broadcast_if_small
from .sequence import HotKeys, find_hot_keys, previous_values, row_positions


def route_stops(raw: DataFrame) -> DataFrame:
    """One row per (route_id, stop_index), taken from its earliest commit.

    Rows tied on the earliest commit are identical copies, so which one is
    taken does not matter.
    """
    first = F.min_by(
        F.struct("latitude", "longitude", "distance_from_previous_km", "city"), F.col("committed_at")
    )
    return (
        raw.groupBy("route_id", "stop_index")
        .agg(first.alias("_s"))
        .select(
            "route_id",
            "stop_index",
            F.col("_s.latitude").alias("latitude"),
            F.col("_s.longitude").alias("longitude"),
            F.col("_s.distance_from_previous_km").alias("reported_km"),
            F.col("_s.city").alias("city"),
        )
    )


def route_legs(stops: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Great-circle length of the leg into each stop from the previous stop of its route.

    The previous stop has the greatest smaller stop_index.  leg_km is 0 for a
    route's first stop, NULL when any of the four coordinates is NULL, and
    otherwise the haversine distance rounded half up to 2 decimals.  ``raw``,
    the rows the stops come from, lets hot routes be found on the raw scan.
    """
    paired = previous_values(
        stops, "route_id", ["stop_index"], ["stop_index", "latitude", "longitude"], probe=raw
    )
    distance = haversine_km(
        F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")
    )
    leg = F.when(F.col("prev_stop_index").isNull(), F.lit(0.0)).otherwise(F.round(distance, 2))
    return paired.withColumn("leg_km", leg.cast("double"))


def route_leg_distances(raw: DataFrame) -> DataFrame:
    return route_legs(route_stops(raw), raw).select(
        "route_id", "stop_index", "latitude", "longitude", "leg_km"
    )


def route_distance_mismatches(raw: DataFrame, tolerance_km: float = 0.02) -> DataFrame:
    """Stops whose reported distance differs from the recomputed leg by more than the tolerance.

    Also reported: exactly one of the two is NULL.  Both NULL is not reported.
    """
    legs = route_legs(route_stops(raw), raw)
    gap = F.round(F.abs(F.col("reported_km") - F.col("leg_km")), 9)
    one_null = F.col("reported_km").isNull() != F.col("leg_km").isNull()
    return legs.filter(one_null | (gap > tolerance_km)).select(
        "route_id", "stop_index", "reported_km", "leg_km"
    )


def with_hilbert_index(df: DataFrame, x: str, y: str, out: str, order: int = 10) -> DataFrame:
    """Add ``out``: the position of integer cell (x, y) along a Hilbert curve over a 2^order grid.

    Built from bit operations on columns, one projection per level so each
    level reads the previous level's columns instead of repeating their
    expressions.  Cells close on the curve are close on the grid, so sorting
    by the index gives a short tour through scattered points.
    """
    n = 1 << order
    cur = df.withColumns({"_hx": F.col(x), "_hy": F.col(y), out: F.lit(0).cast("long")})
    s = n >> 1
    while s > 0:
        hx, hy = F.col("_hx"), F.col("_hy")
        rx = F.when(hx.bitwiseAND(s) > 0, 1).otherwise(0)
        ry = F.when(hy.bitwiseAND(s) > 0, 1).otherwise(0)
        cur = cur.withColumns({"_rx": rx, "_ry": ry})
        rx, ry = F.col("_rx"), F.col("_ry")
        flip = (ry == 0) & (rx == 1)
        fx = F.when(flip, F.lit(n - 1) - hx).otherwise(hx)
        fy = F.when(flip, F.lit(n - 1) - hy).otherwise(hy)
        cur = cur.withColumns(
            {
                out: F.col(out) + F.lit(s * s).cast("long") * (rx * 3).bitwiseXOR(ry).cast("long"),
                "_hx": F.when(ry == 0, fy).otherwise(fx),
                "_hy": F.when(ry == 0, fx).otherwise(fy),
            }
        )
        s >>= 1
    return cur.drop("_hx", "_hy", "_rx", "_ry")


def _grid(value: Column, lo: float, hi: float, order: int) -> Column:
    cells = (1 << order) - 1
    clipped = F.least(F.greatest(value, F.lit(lo)), F.lit(hi))
    return F.floor((clipped - lo) / (hi - lo) * cells).cast("int")


def optimize_route_order(raw: DataFrame, directory: DataFrame, order: int = 10) -> DataFrame:
    """A shorter stop order for each route, never longer than the reported one.

    Coordinates come from the city directory where the stop's city is known
    (repairing damaged stored coordinates), else from the stop itself.  The
    candidate tour keeps the route's first stop and visits the others in
    Hilbert-curve order of (longitude, latitude).  Each route keeps whichever
    of the reported and the candidate order is shorter in total great-circle
    length.  One row per stop: its original index, its 0-based position in
    the chosen order, and the route's original and chosen total lengths in km.
    Stops without coordinates go to the end of the candidate tour and add no
    length.
    """
    ref = directory.select("city", F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))
    located = (
        route_stops(raw)
        .join(broadcast_if_small(ref), "city", "left")
        .select(
            "route_id",
            "stop_index",
            F.coalesce("_dlat", "latitude").alias("lat"),
            F.coalesce("_dlon", "longitude").alias("lon"),
        )
    )
    gridded = located.withColumns(
        {
            "_gx": _grid(F.col("lon"), -180.0, 180.0, order),
            "_gy": _grid(F.col("lat"), -90.0, 90.0, order),
        }
    )
    # The stops are read again for each ordering; compute them once.
    stops = cut_lineage(with_hilbert_index(gridded, "_gx", "_gy", "_curve", order).drop("_gx", "_gy"))
    nowhere = F.col("lat").isNull() | F.col("lon").isNull()
    curve = F.when(nowhere, F.lit(1 << (2 * order)).cast("long")).otherwise(F.col("_curve"))

    by_index = find_hot_keys(stops, "route_id", "stop_index")
    if by_index.stats is None:
        # Every route fits in one task: all windows below share a single exchange.
        route = Window.partitionBy("route_id")
        first = F.col("stop_index") == F.min("stop_index").over(route)
        keyed = stops.withColumn("_rank", F.when(first, -1).otherwise(curve))
        for name, columns in (("original", ["stop_index"]), ("candidate", ["_rank", "stop_index"])):
            ordered = route.orderBy(*columns)
            leg = haversine_km(F.lag("lat").over(ordered), F.lag("lon").over(ordered), F.col("lat"), F.col("lon"))
            keyed = keyed.withColumns({f"_{name}_leg": F.coalesce(leg, F.lit(0.0)), f"_{name}_pos": F.row_number().over(ordered)})
        positioned = keyed.withColumns({f"{name}_km": F.sum(f"_{name}_leg").over(route) for name in ("original", "candidate")})
    else:
        firsts = stops.groupBy("route_id").agg(F.min("stop_index").alias("_first"))
        ranked = stops.join(firsts, "route_id")
        keyed = cut_lineage(ranked.withColumn("_rank", F.when(F.col("stop_index") == F.col("_first"), -1).otherwise(curve)).drop("_first"))
        by_curve = find_hot_keys(keyed, "route_id", "_rank")

        def tour_length(order_cols: list[str], label: str, hot: HotKeys) -> DataFrame:
            paired = previous_values(keyed, "route_id", order_cols, ["lat", "lon"], prefix="_p_", hot=hot)
            leg = F.coalesce(haversine_km(F.col("_p_lat"), F.col("_p_lon"), F.col("lat"), F.col("lon")), F.lit(0.0))
            return paired.groupBy("route_id").agg(F.sum(leg).alias(label))

        totals = tour_length(["stop_index"], "original_km", by_index).join(
            tour_length(["_rank", "stop_index"], "candidate_km", by_curve), "route_id"
        )
        positioned = row_positions(keyed, "route_id", ["_rank", "stop_index"], "_candidate_pos", hot=by_curve)
        positioned = row_positions(positioned, "route_id", ["stop_index"], "_original_pos", hot=by_index).join(totals, "route_id")
    use_candidate = F.col("candidate_km") < F.col("original_km")
    return positioned.select(
        "route_id",
        "stop_index",
        (F.when(use_candidate, F.col("_candidate_pos")).otherwise(F.col("_original_pos")) - 1)
        .cast("int")
        .alias("new_position"),
        F.round("original_km", 2).alias("original_km"),
        F.round(F.least("original_km", "candidate_km"), 2).alias("optimized_km"),
    )
