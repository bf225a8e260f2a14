"""Exact deduplication of documents through content-defined chunk recipes.

Each text is cut where its own content says so (after a sentence end that
follows one of a few letters), so equal stretches of text give equal chunks
wherever they stand.  Chunks are deduplicated to identifiers, the identifiers
are verified against the chunks' contents, and documents are then compared by
their ordered identifier lists.  Text crosses the network once, as distinct
chunks; every later step moves identifiers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sleighstream.session import cut_lineage

#: Runs of white space that differ from a single space.
WHITE_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: A chunk ends after a sentence end that follows one of these letters (about one
#: sentence in three), at the latest after 4,096 characters.
CHUNK = r"(?s).{1,4096}?(?:[aeiouydtあ-ヿ][.!?。！？]\x20|$)|.{4096}"


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def _hash(chunk: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(chunk), 64 - bits) if bits < 64 else F.xxhash64(chunk)


def _conflicts(chunks: DataFrame) -> DataFrame | None:
    """(hash, chunk, content): chunks that share a hash with other contents, numbered from 1; None if there are none.

    ``chunks`` holds (hash, chunk) of every occurrence.  Occurrences are
    merged within each task before distinct chunks are exchanged, so a chunk
    that a third of all documents share costs one row per task.
    """
    contents = chunks.distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("contents"))
    shared = cut_lineage(contents.where("contents > 1").select("hash"))
    if shared.isEmpty():
        return None
    number = F.row_number().over(W.partitionBy("hash").orderBy("chunk"))
    return cut_lineage(chunks.join(shared, "hash", "left_semi").distinct().select("hash", "chunk", number.alias("content")))


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hash_bits: int = 64) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they agree after each run of white space became one
    space; NULL counts as an empty text.  Of equal texts the smallest id
    stays.  Every input row gives a row, repeated rows and ids included: each
    counts in ``group_size``, and rows that share the smallest id all stay.  A
    NULL id never beats another id; in a class of NULL ids alone ``keep_id``
    is NULL and every row stays.  An empty table gives an empty table.

    ``hash_bits`` shortens the chunk hashes; results do not depend on it,
    because contents behind one hash are told apart by their text.
    """
    text = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"))
    chunked = text.withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))
    occurrences = chunked.select("id", F.posexplode("chunks").alias("at", "chunk")).withColumn("hash", _hash(F.col("chunk"), hash_bits))

    conflicts = _conflicts(occurrences.select("hash", "chunk"))
    recipes = chunked.select("id", F.sha2("text", 256).alias("sha256"), "chunks")
    identifiers = F.transform("chunks", lambda chunk: F.struct(_hash(chunk, hash_bits).alias("hash"), F.lit(0).alias("content")))
    if conflicts is None:
        recipes = recipes.select("id", "sha256", identifiers.alias("recipe"))
    else:
        recipes = _told_apart(recipes, conflicts, hash_bits)
    recipes = cut_lineage(recipes)

    classes = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeated = classes.where("group_size > 1")
    row = recipes.join(repeated, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return row.select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def _told_apart(recipes: DataFrame, conflicts: DataFrame, hash_bits: int) -> DataFrame:
    """Recipes whose identifiers carry the number of the content behind a shared hash."""
    keyed = recipes.withColumn("row", F.struct(F.monotonically_increasing_id().alias("n"), "id", "sha256"))
    keyed = cut_lineage(keyed.select("row", "chunks"))
    parts = keyed.select("row", F.posexplode_outer("chunks").alias("at", "chunk")).withColumn("hash", _hash(F.col("chunk"), hash_bits))
    parts = parts.join(conflicts, ["hash", "chunk"], "left")
    part = F.struct("at", "hash", F.coalesce("content", F.lit(0)).alias("content"))
    ordered = F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), part)))
    recipe = F.transform(ordered, lambda p: F.struct(p["hash"].alias("hash"), p["content"].alias("content")))
    return parts.groupBy("row").agg(recipe.alias("recipe")).select("row.id", "row.sha256", "recipe")


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each distinct text, with all its columns; see ``duplicate_classes`` for which one."""
    kept = duplicate_classes(docs, id_column, text_column).where("kept")
    kept = kept.groupBy(F.col(id_column).alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).agg(F.count(F.lit(1)).alias("_rows"))
    kept = cut_lineage(kept)
    marked = docs.withColumn("_text", F.sha2(normalised(F.col(text_column)), 256))

    def among(keys: DataFrame) -> DataFrame:
        same = marked[id_column].eqNullSafe(keys["_kept_id"]) & (marked["_text"] == keys["_kept_text"])
        return marked.join(keys, same, "left_semi")

    once, repeated = among(kept.where("_rows = 1")), kept.where("_rows > 1")
    if not repeated.isEmpty():  # whole texts move once more only where rows are stored several times
        once = once.unionByName(among(repeated).dropDuplicates([id_column, "_text"]))
    return once.select(*docs.columns)
