"""Relational helpers shared by dashboard queries: newest window, top-k,
shares, running totals and changes between consecutive windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_window(df: DataFrame, col: str = "window_start") -> DataFrame:
    """All rows of the newest window.

    The one-row ``max`` aggregate is broadcast and equi-joined back, so the
    table is scanned twice but never sorted; keys missing from the newest
    window are missing from the result, and empty input gives no rows.
    """
    newest = df.agg(F.max(col).alias(col))
    return df.join(F.broadcast(newest), on=col, how="inner")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def share_of_total(df: DataFrame, count_col: str, out: str, places: int | None = 2) -> DataFrame:
    """Each row's share of the column total, as a percentage.

    Meant for small, already aggregated inputs (one row per group): the
    total is a window over the whole frame.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    pct = F.col(count_col).cast("double") * F.lit(100.0) / total
    if places is not None:
        pct = F.round(pct, places)
    return df.withColumn(out, pct.cast("double"))


def running_totals(
    df: DataFrame, order_col: str, cols: dict[str, str]
) -> DataFrame:
    """Running sums ``{out: source}`` over rows in ``order_col`` order (ties share a frame).

    Meant for window-level gold tables (one row per window).  NULLs are
    skipped and a sum with no values yet is 0.
    """
    w = Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {out: F.coalesce(F.sum(src).over(w), F.lit(0)) for out, src in cols.items()}
    )


def change_from_previous(
    df: DataFrame, order_col: str, cols: dict[str, Column]
) -> DataFrame:
    """``value - previous value`` for each ``{out: value}``, previous by ``order_col``.

    NULL for the first row and wherever either value is NULL.
    """
    w = Window.orderBy(order_col)
    return df.withColumns({out: value - F.lag(value).over(w) for out, value in cols.items()})
