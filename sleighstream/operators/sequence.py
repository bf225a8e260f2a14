"""Ordered operations within a key without sending a hot key to one task.

A window partitioned by key sends every row of a key to one task.  When one
key holds a large share of the data (an empty delivery id, a runaway route)
that task becomes the job.  These operators split such keys into contiguous
ranges ("pieces") of the leading order column, run the window per piece and
stitch the pieces together through small per-piece aggregates, so results
are exact and no task holds more than about ``max_rows_per_group`` rows of
a key.  Keys below the limit use a plain window; when no key is above it,
the operators are a plain window and nothing more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_GROUP = 2_000_000
# Smallest support Spark's frequent-items sketch accepts.
MIN_SKETCH_SUPPORT = 1e-4

# Pieces that one key is cut into, at most.
MAX_PIECES = 4096

_HELPERS = ["_rows", "_cuts", "_lead", "_piece"]


@dataclass(frozen=True)
class HotKeys:
    """Result of hot-key detection for one key and leading order column.

    ``stats`` holds one row per hot key (row count and the lead's values
    where its pieces begin), or is None when no key is hot.  Detect once with ``find_hot_keys`` and
    pass it to several operators over the same rows and ordering.
    """

    key: str
    lead: str
    stats: DataFrame | None


def find_hot_keys(
    df: DataFrame,
    key: str,
    lead: str,
    max_rows_per_group: int = DEFAULT_MAX_ROWS_PER_GROUP,
    probe: DataFrame | None = None,
) -> HotKeys:
    """Detect the hot keys of ``df`` for an ordering led by ``lead`` (see ``hot_key_stats``)."""
    return HotKeys(key, lead, hot_key_stats(df, key, lead, max_rows_per_group, probe))


def _resolve(
    df: DataFrame, key: str, lead: str, max_rows: int, probe: DataFrame | None, hot: HotKeys | None
) -> DataFrame | None:
    if hot is None:
        return hot_key_stats(df, key, lead, max_rows, probe)
    if (hot.key, hot.lead) != (key, lead):
        raise ValueError("hot keys were found for another key or ordering")
    return hot.stats


def _lead_number(df: DataFrame, lead: str) -> Column:
    if dict(df.dtypes)[lead] in ("timestamp", "timestamp_ntz", "date"):
        return F.col(lead).cast("timestamp").cast("double")
    return F.col(lead).cast("double")


def hot_key_stats(
    df: DataFrame,
    key: str,
    lead: str,
    max_rows_per_group: int,
    probe: DataFrame | None = None,
) -> DataFrame | None:
    """Row count and cuts of ``lead`` for each key holding more than ``max_rows_per_group`` rows.

    The cuts are approximate quantiles, so each piece has about as many rows, however the
    values lie; rows with equal leads stay together.

    ``probe`` may name a cheaper frame whose rows per key are at least those
    of ``df`` (such as the raw rows ``df`` was aggregated or filtered from);
    candidates are then looked for there, so ``df`` itself is only computed
    for the candidate keys.

    Returns None when the frame has no more rows than the limit (no key can
    be hot).  Otherwise candidates come from Spark's frequent-items sketch, a
    single pass with bounded map-side counters and no shuffle, whose answer
    contains every key above the support (plus possibly some below it); exact
    counts are then taken for the candidates only.  At most
    ``rows / max_rows_per_group`` keys qualify, so the result is small.

    The sketch accepts a support of at least 1e-4, so on very large inputs a
    key is split once it holds more than both ``max_rows_per_group`` rows and
    0.01% of all rows; a key below that stays in one window partition.
    """
    scout = df if probe is None else probe.select(key)
    total = scout.count()
    if total <= max_rows_per_group:
        return None
    support = min(1.0, max(max_rows_per_group / total, MIN_SKETCH_SUPPORT))
    found = scout.stat.freqItems([key], support).first()[0] or []
    candidates = [k for k in found if k is not None]
    if not candidates:
        return None
    spark = df.sparkSession
    picked = spark.createDataFrame([(k,) for k in candidates], df.select(key).schema)
    lead_num = _lead_number(df, lead)
    # Enough cuts for the largest possible key; a smaller one has more pieces than it needs.
    pieces = min(-(-total // max_rows_per_group), MAX_PIECES)
    shares = [i / pieces for i in range(1, pieces)]
    accuracy = max(10_000, 4 * pieces)
    return (
        df.join(F.broadcast(picked), on=key, how="left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.percentile_approx(lead_num, shares, accuracy).alias("_cuts"))
        .filter(F.col("_rows") > max_rows_per_group)
    )


def _split(df: DataFrame, key: str, lead: str, stats: DataFrame) -> DataFrame:
    """Add ``_piece``: 0 for ordinary keys, a range number along ``lead`` for hot keys.

    Pieces of a key are ordered like ``lead`` (NULL leads sort first, in
    piece 0), so ordering by (piece, order columns) equals ordering by the
    order columns.  ``_rows`` is NULL for ordinary keys.
    """
    # At most rows / max_rows_per_group keys qualify, so this side is small.
    tagged = df.join(F.broadcast(stats), on=key, how="left").withColumn("_lead", _lead_number(df, lead))
    # How many cuts are smaller, by binary search: one projection per halving.
    tagged, step = tagged.withColumn("_piece", F.lit(0)), MAX_PIECES // 2
    while step:
        further = F.get("_cuts", F.col("_piece") + step - 1) < F.col("_lead")
        tagged, step = tagged.withColumn("_piece", F.col("_piece") + F.when(further, step).otherwise(0)), step // 2
    whole = F.col("_rows").isNull() | F.col("_lead").isNull()
    return tagged.withColumn("_piece", F.when(whole, 0).otherwise(F.col("_piece") + 1).cast("long"))


def previous_values(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    prefix: str = "prev_",
    max_rows_per_group: int = DEFAULT_MAX_ROWS_PER_GROUP,
    probe: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    The previous row is the one before, within the same ``key``, in ascending
    ``order`` (ties keep an arbitrary but consistent order); NULL on a key's
    first row.  ``order[0]`` must be numeric, a timestamp or a date.  See
    ``hot_key_stats`` for ``probe``; ``hot`` reuses an earlier detection.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    stats = _resolve(df, key, order[0], max_rows_per_group, probe, hot)
    if stats is None:
        prev = F.lag(packed).over(Window.partitionBy(key).orderBy(*order))
        out = df.withColumn("_prev", prev)
        out = out.withColumns({prefix + c: F.col("_prev").getField(c) for c in carry})
        return out.drop("_prev")

    tagged = _split(df, key, order[0], stats)
    w = Window.partitionBy(key, "_piece").orderBy(*order)
    with_prev = tagged.withColumn("_prev", F.lag(packed).over(w)).withColumn(
        "_first_in_piece", F.row_number().over(w) == 1
    )
    # Last row of each piece of a hot key, handed to the first row of the next piece.
    order_struct = F.struct(*[F.col(c) for c in order])
    last_rows = (
        with_prev.filter(F.col("_rows").isNotNull())
        .groupBy(key, "_piece")
        .agg(F.max_by(packed, order_struct).alias("_last"))
    )
    boundary = last_rows.withColumn(
        "_carry_in", F.lag("_last").over(Window.partitionBy(key).orderBy("_piece"))
    ).select(key, "_piece", "_carry_in")
    # One row per piece of a hot key: at most 2 * rows / max_rows_per_group rows.
    joined = with_prev.join(F.broadcast(boundary), on=[key, "_piece"], how="left")
    prev = F.when(F.col("_first_in_piece"), F.col("_carry_in")).otherwise(F.col("_prev"))
    out = joined.withColumn("_prev", prev)
    out = out.withColumns({prefix + c: F.col("_prev").getField(c) for c in carry})
    return out.drop(*_HELPERS, "_prev", "_first_in_piece", "_carry_in")


def row_positions(
    df: DataFrame,
    key: str,
    order: list[str],
    out: str = "position",
    max_rows_per_group: int = DEFAULT_MAX_ROWS_PER_GROUP,
    probe: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, 3 ... numbering the rows of each key in ``order``.

    Rows of a hot key are numbered within their piece and offset by the row
    counts of the key's earlier pieces.  See ``hot_key_stats`` for ``probe``;
    ``hot`` reuses an earlier detection.
    """
    stats = _resolve(df, key, order[0], max_rows_per_group, probe, hot)
    if stats is None:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("long"))

    tagged = _split(df, key, order[0], stats)
    w = Window.partitionBy(key, "_piece").orderBy(*order)
    numbered = tagged.withColumn("_n", F.row_number().over(w))
    sizes = numbered.filter(F.col("_rows").isNotNull()).groupBy(key, "_piece").agg(
        F.count(F.lit(1)).alias("_size")
    )
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(key, "_piece", "_offset")
    # One row per piece of a hot key: at most 2 * rows / max_rows_per_group rows.
    joined = numbered.join(F.broadcast(offsets), on=[key, "_piece"], how="left")
    result = joined.withColumn(out, (F.col("_n") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long"))
    return result.drop(*_HELPERS, "_n", "_offset")
