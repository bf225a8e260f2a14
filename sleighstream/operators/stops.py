"""What is currently known of each stop, and tracks of the routes that stops form.

A stop (route_id, stop_index) may be reported several times, and each report may
be appended more than once.  Its current report is the valid one with the
newest event time; among equal times the one committed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .places import with_known_city
from .rollups import EVENT_TIME, EXACT_DECIMAL

STOP = ["route_id", "stop_index"]

#: Stop indexes that one task puts in order at a time.
PIECE = 4096


def newer(committed_at: str = "committed_at", event_time: str = EVENT_TIME) -> Column:
    """What decides between two reports of a stop: the greater value is the current one."""
    return F.struct(F.col(event_time).alias("time"), (-F.unix_micros(committed_at)).alias("first"))


def current_reports(valid: DataFrame, values: list[str]) -> DataFrame:
    """One row per stop with the given columns of its current report, event and commit time included.

    ``commits`` holds the distinct commit times of all its reports, so that copies
    and repeated appends can be told from new reports.
    """
    columns = [*values, EVENT_TIME, "committed_at"]
    grouped = valid.groupBy(*STOP).agg(
        F.max_by(F.struct(*columns), newer()).alias("_now"), F.collect_set("committed_at").alias("commits")
    )
    return grouped.select(*STOP, *[F.col("_now")[c].alias(c) for c in columns], "commits")


def delay_runs(flags: Column) -> Column:
    """Runs in a text of 0s and 1s: first and last run of 1s, longest run, and whether all are 1s."""
    runs = F.transform(F.split(flags, "0"), lambda run: F.length(run))
    return F.struct(
        runs[0].alias("first"), F.element_at(runs, -1).alias("last"), F.array_max(runs).alias("longest"), (F.size(runs) == 1).alias("whole")
    )


def longest_run(pieces: Column) -> Column:
    """The longest run over consecutive pieces, given as an ordered array of ``delay_runs``."""
    none = F.struct(F.lit(0).cast("long").alias("longest"), F.lit(0).cast("long").alias("open"))

    def add(before: Column, piece: Column) -> Column:
        joined = before["open"] + piece["first"]
        return F.struct(
            F.greatest(before["longest"], joined, piece["longest"].cast("long")).alias("longest"),
            F.when(piece["whole"], joined).otherwise(piece["last"].cast("long")).alias("open"),
        )

    return F.aggregate(pieces, none, add)["longest"]


def route_tracks(valid: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row per route: its stops, load, distance, last place and report, delays, and longest run of delayed stops.

    Routes are worked on in pieces of ``piece`` stop indexes, each reduced to sums and to its runs of
    delays.  Pieces are merged in order, so a route of any length needs no task of its own.
    Missing stop indexes don't break a run.
    """
    stops = current_reports(valid, ["num_gifts", "distance_from_previous_km", "city", "latitude", "longitude", "status"])
    delayed = F.col("status") == "delayed"
    ordered = F.array_sort(F.collect_list(F.struct("stop_index", F.when(delayed, "1").otherwise("0").alias("flag"))))
    place = F.struct("stop_index", "city", "latitude", "longitude")
    pieces = stops.groupBy("route_id", F.floor(F.col("stop_index") / piece).alias("piece")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("num_gifts").alias("gifts"),
        F.sum(F.col("distance_from_previous_km").cast(EXACT_DECIMAL)).alias("distance_km"),
        F.max(place).alias("last"),
        F.max(EVENT_TIME).alias("last_report"),
        F.count_if(delayed).alias("delayed_stops"),
        delay_runs(F.array_join(F.transform(ordered, lambda stop: stop["flag"]), "")).alias("runs"),
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("piece", "runs"))), lambda part: part["runs"])
    return pieces.groupBy("route_id").agg(
        F.sum("stops").cast("long").alias("stops"),
        F.sum("gifts").cast("long").alias("gifts"),
        F.sum("distance_km").cast("double").alias("distance_km"),
        F.max("last").alias("_last"),
        F.max("last_report").alias("last_report"),
        F.sum("delayed_stops").cast("long").alias("delayed_stops"),
        longest_run(in_order).alias("longest_delay_run"),
    ).select(
        "route_id", "stops", "gifts", "distance_km", F.col("_last.city").alias("last_city"),
        F.col("_last.latitude").alias("last_latitude"), F.col("_last.longitude").alias("last_longitude"),
        "last_report", "delayed_stops", "longest_delay_run",
    )


def gift_coverage(current: DataFrame, directory: DataFrame) -> DataFrame:
    """Deliveries and gifts of every city of the directory, also per 1,000 inhabitants.

    A delivery counts for the directory's city of the same name, or else for the only one whose
    name differs just in case and surrounding spaces.  Deliveries are counted by the name as it
    was reported before names are matched, so a busy city is no burden.
    """
    reported = current.groupBy("city").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("delivered", "delayed", "en_route")],
        F.sum(F.when(F.col("status") == "delivered", F.col("num_gifts"))).alias("gifts"),
    )
    counted = with_known_city(cut_lineage(reported), directory).groupBy(F.col("known_city").alias("city")).agg(
        *[F.sum(c).alias(c) for c in ("delivered", "delayed", "en_route", "gifts")]
    )
    joined = directory.select("city", "population").join(counted, "city", "left")
    totals = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("delivered", "delayed", "en_route", "gifts")]
    joined = joined.select("city", "population", *totals)
    return joined.withColumn("gifts_per_1000", F.try_divide(F.col("gifts") * F.lit(1000.0), F.col("population")))
