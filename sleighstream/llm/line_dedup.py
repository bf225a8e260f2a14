"""Removal of repeated passages of three or more lines.

Every run of three consecutive lines is a window.  Windows are hashed, equal
windows are found across all documents, and the lines that later occurrences
cover are removed; overlapping windows merge into longer passages by
themselves.  Only hashes and positions are grouped; texts meet their removed
positions in one join on the document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _windows(docs: DataFrame) -> DataFrame:
    """(hash, check, id, at) of every window of three lines that isn't blank; ``at`` counts lines from 0."""
    def window(line, i):
        a, b, c = line, F.get("lines", i + 1), F.get("lines", i + 2)
        blank = F.trim(F.concat(a, b, c)) == ""
        return F.when(~blank, F.struct(F.xxhash64(a, b, c).alias("hash"), F.xxhash64(c, F.lit(1), b, a).alias("check")))

    last = F.size("lines") - (WINDOW_LINES - 1)
    starts = F.when(last > 0, F.slice("lines", F.lit(1), last)).otherwise(F.array().cast("array<string>"))
    each = docs.select("id", F.posexplode(F.transform(starts, window)).alias("at", "window"))
    return each.where("window is not null").select("window.hash", "window.check", "id", "at")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_lines, n_removed and the text that is left.

    The first occurrence of a window, by document id and position, stays
    whole; the lines of later ones go, in the same document too.  Texts of
    fewer than three lines stay as they are, as do windows of blank lines.
    NULL counts as an empty text of one empty line.  Rows that share an id (or
    have none) count as one document: they don't make each other's lines
    repeated, and what is removed from one is removed from each.  An empty
    table gives an empty table.
    """
    lines = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)
    docs = docs.select(F.col(id_column).alias("id"), lines.alias("lines"))
    windows = _windows(docs)
    place = F.struct("id", "at")
    repeated = (
        windows.groupBy("hash", "check")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last")
        .select("hash", "check", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at"))
    )
    same_document = F.col("id").eqNullSafe(F.col("first_id"))
    later = windows.join(repeated, ["hash", "check"]).where(~(same_document & (F.col("at") == F.col("first_at"))))
    # Where a later window overlaps the first one, only the lines behind the first go.
    begin = F.when(same_document, F.greatest(F.col("at"), F.col("first_at") + WINDOW_LINES)).otherwise(F.col("at"))
    covered = later.select("id", F.explode(F.sequence(begin, F.col("at") + WINDOW_LINES - 1)).alias("line"))
    covered = covered.groupBy("id").agg(F.collect_set("line").alias("removed")).withColumnRenamed("id", "removed_id")

    joined = docs.join(covered, docs["id"].eqNullSafe(covered["removed_id"]), "left")
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("removed").isNull(), numbers).otherwise(F.array_except(numbers, F.col("removed")))
    return joined.withColumn("kept", kept).select(
        F.col("id").alias(id_column),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("text"),
    )
