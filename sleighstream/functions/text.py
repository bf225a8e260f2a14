"""Text helpers for dashboard cards and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_unit(value: Column, places: int, suffix: str) -> Column:
    """Round half up to ``places`` decimals and print with one decimal and a unit.

    The number is printed in plain notation, never with an exponent:
    ``123456.7 -> '123457.0 km'`` for ``places=0``.
    """
    rounded = F.round(value.cast("double"), places)
    return F.concat(rounded.cast("decimal(38,1)").cast("string"), F.lit(suffix))


def bucketize(value: Column, edges: list[float], labels: list[str]) -> Column:
    """Label a number by upper-exclusive edges; values past the last edge and NULL get the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when if expr is None else expr.when)(value < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def label_ordinal(value: Column, labels: list[str]) -> Column:
    """Position of a label in ``labels`` (for sorting in a fixed custom order)."""
    expr = None
    for i, label in enumerate(labels):
        expr = (F.when if expr is None else expr.when)(value == label, F.lit(i))
    return expr.otherwise(F.lit(len(labels)))
