"""Audits of the source log: repeated ids, reference mismatches, lateness,
status changes and approximate distinct counts."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .rollups import EVENT_TIME, WATERMARK_DELAY, tumble
from .sequence import previous_values

# Largest directory that is broadcast to every task; a larger one is shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Delivery ids occurring in at least two raw rows.

    distinct_versions counts rows that differ in any column; distinct_statuses
    counts non-NULL statuses.  A producer writes a stop of a route once per commit, so
    rows that agree in route, stop and commit time are copies; only these
    columns are grouped and exchanged.  Copies are collapsed first (map-side
    combined), so the second grouping by id sees one row per version.
    """
    versions = (
        raw.filter(F.col("delivery_id").isNotNull())
        .groupBy("delivery_id", "status", "route_id", "stop_index", "committed_at")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy("delivery_id")
        .agg(
            F.sum("_copies").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.count_distinct("status").alias("distinct_statuses"),
            F.min("committed_at").alias("first_committed_at"),
            F.max("committed_at").alias("last_committed_at"),
        )
        .filter(F.col("occurrences") >= 2)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    The count is checked first, so a reference table that grows past the
    bound falls back to a shuffled join instead of exhausting executor memory.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def city_reference_mismatches(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Raw rows whose place attributes disagree with the city directory.

    problem is 'unknown_city' when the city text matches no directory entry
    exactly, else 'coordinates_differ' when latitude or longitude is NULL or
    differs, else 'attributes_differ' when country, region or timezone differs.
    """
    ref = directory.select(
        F.col("city"),
        F.col("country").alias("_country"),
        F.col("region").alias("_region"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        F.col("timezone").alias("_tz"),
        F.lit(True).alias("_known"),
    )
    joined = raw.join(broadcast_if_small(ref), on="city", how="left")
    coords_differ = (
        F.col("latitude").isNull()
        | F.col("longitude").isNull()
        | (F.col("latitude") != F.col("_lat"))
        | (F.col("longitude") != F.col("_lon"))
    )
    attrs_differ = (
        ~F.col("country").eqNullSafe(F.col("_country"))
        | ~F.col("region").eqNullSafe(F.col("_region"))
        | ~F.col("timezone").eqNullSafe(F.col("_tz"))
    )
    problem = (
        F.when(F.col("_known").isNull(), F.lit("unknown_city"))
        .when(coords_differ, F.lit("coordinates_differ"))
        .when(attrs_differ, F.lit("attributes_differ"))
    )
    return (
        joined.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("route_id", "stop_index", "committed_at", "city", "problem")
    )


def late_arrival_audit(
    validated: DataFrame,
    window: str = "1 minute",
    delay_minutes: int = 5,
    commit_buckets: int = 2048,
) -> DataFrame:
    """Per window, validated rows and those a commit-by-commit stream would drop as late.

    Rows arrive grouped by ``committed_at``.  A commit's watermark is the
    newest event time of all earlier commits minus the delay; a row is late
    when its window ends at or before that watermark.

    Rows are first reduced to one row per (commit, window) with a count and
    the newest event time, so only these groups are shuffled and joined.
    The running maximum over commits is computed in two levels: commits are
    cut into about ``commit_buckets`` contiguous ranges of commit time at
    approximate quantiles (so a burst of commits in one minute still spreads
    over many ranges), a window runs within each range, and a second window
    runs over one row per range.
    """
    groups = validated.groupBy("committed_at", F.window(EVENT_TIME, window).alias("_w")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(EVENT_TIME).alias("_newest")
    )
    groups = cut_lineage(groups)  # the quantiles and both branches below read it
    commits = groups.groupBy("committed_at").agg(F.max("_newest").alias("_newest"))
    commits = commits.withColumn("_t", F.unix_micros("committed_at").cast("double"))
    probabilities = [i / commit_buckets for i in range(1, commit_buckets)]
    edges = sorted(set(commits.approxQuantile("_t", probabilities, 1.0 / (4 * commit_buckets))))
    splits = [float("-inf")] + (edges or [0.0]) + [float("inf")]
    commits = Bucketizer(
        splits=splits, inputCol="_t", outputCol="_bucket", handleInvalid="keep"
    ).transform(commits)
    in_bucket = Window.partitionBy("_bucket").orderBy("committed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    commits = commits.withColumn("_before_in_bucket", F.max("_newest").over(in_bucket))
    buckets = commits.groupBy("_bucket").agg(F.max("_newest").alias("_bucket_newest"))
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before_bucket", F.max("_bucket_newest").over(across))
    # One row per bucket: at most commit_buckets rows.
    watermarks = commits.join(F.broadcast(buckets.select("_bucket", "_before_bucket")), "_bucket").select(
        "committed_at",
        (
            F.greatest("_before_bucket", "_before_in_bucket")
            - F.make_dt_interval(mins=F.lit(delay_minutes))
        ).alias("_watermark"),
    )
    flagged = groups.join(watermarks, "committed_at").withColumn(
        "_late", F.coalesce(F.col("_w.end") <= F.col("_watermark"), F.lit(False))
    )
    return (
        flagged.groupBy(F.col("_w.start").alias("window_start"))
        .agg(
            F.sum("_n").cast("long").alias("total_rows"),
            F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).cast("long").alias("late_rows"),
        )
    )


def status_transitions(silver: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Status changes of each delivery id across its reports, in event-time order.

    Rows of an id are ordered by event time, ties by status; each consecutive
    pair whose status differs gives one row.  ``raw``, the rows silver was
    validated from, lets frequent ids be found on the raw scan.
    """
    rows = silver.select("delivery_id", "status", EVENT_TIME)
    paired = previous_values(
        rows, "delivery_id", [EVENT_TIME, "status"], ["status", EVENT_TIME], probe=raw
    )
    return paired.filter(
        F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status"))
    ).select(
        "delivery_id",
        F.col("prev_status").alias("from_status"),
        F.col("prev_" + EVENT_TIME).alias("from_time"),
        F.col("status").alias("to_status"),
        F.col(EVENT_TIME).alias("to_time"),
    )


def approx_unique_per_window(
    silver: DataFrame, key: str = "delivery_id", window: str = "1 minute", lg_config_k: int = 12
) -> DataFrame:
    """Approximate distinct ``key`` values per window, from mergeable HLL sketches.

    Each task builds a fixed-size sketch per window and only sketches are
    shuffled, so the cost does not grow with the number of distinct ids.
    Small windows are counted exactly (the sketch keeps single hashes until
    it fills).  The key is prefixed before hashing so an empty string counts
    as an id.
    """
    token = F.concat(F.lit("#"), F.col(key))
    return tumble(
        silver,
        window,
        (),
        [
            F.count(F.lit(1)).alias("total_deliveries"),
            F.hll_sketch_estimate(F.hll_sketch_agg(token, lg_config_k))
            .cast("double")
            .alias("distinct_ids_estimate"),
        ],
    )


def late_drops_by_window(valid: DataFrame, window: str = "1 minute", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows per event-time window, and those that a stream fed commit hour by commit hour drops as late.

    A row is dropped when its window ends at or before the newest event time of all
    earlier hours minus ``delay``.  Only one row per hour and window is left when
    the hours are put in order.
    """
    hour = F.date_trunc("hour", "committed_at").alias("_hour")
    counts = cut_lineage(
        valid.groupBy(hour, F.window(EVENT_TIME, window).alias("_window")).agg(F.count(F.lit(1)).alias("_n"), F.max(EVENT_TIME).alias("_newest"))
    )
    hours = counts.groupBy("_hour").agg(F.max("_newest").alias("_newest"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour of the log
    marks = hours.select("_hour", (F.max("_newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("_mark"))
    dropped = F.when(F.col("_window.end") <= F.col("_mark"), F.col("_n")).otherwise(0)
    return counts.join(marks, "_hour").groupBy(F.col("_window.start").alias("window_start")).agg(
        F.sum("_n").cast("long").alias("total_rows"), F.sum(dropped).cast("long").alias("dropped_rows")
    )
