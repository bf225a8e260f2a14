"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column | str, places: int) -> Column:
    """Round half up (away from zero at a tie) to ``places`` decimals, as a double.

    Spark rounds a double through its shortest decimal text, so a mean that is
    exactly ``4.005`` becomes ``4.01``, as exact arithmetic gives.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places).cast("double")


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` as a double; NULL when the total is 0 or NULL."""
    return (F.try_divide(part.cast("double"), total) * F.lit(100.0)).cast("double")


def percent_of(part: Column, total: Column) -> Column:
    """``part * 100.0 / total`` as a double; NULL when the total is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total).cast("double")
