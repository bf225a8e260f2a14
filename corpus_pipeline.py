"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and returns the
same columns; the last one returns where each piece stands in a sequence.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sleighstream.llm import exact_dedup, language_id, packing, queries, shingle_join, suffix_dedup
from sleighstream.session import run_dir


#: A document stays if its language has this share of its five-letter sequences.  Ordinary text has
#: over 0.8 of them, text in a language that the corpus doesn't teach next to none.
KNOWN = 0.15
#: Shorter documents have too few of them to tell.
SHORT = 20


def known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: list[str] | None = None) -> DataFrame:
    """Documents in ``languages``, by default all that the corpus has labels for.

    Those without text or any letter go, and so do those in other languages and in none.
    """
    filters = language_id.fit(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, filters, F.col("text"))
    told = (found["known"] >= KNOWN) | (F.length("text") < SHORT)
    wanted = found["language"].isin(languages) if languages else found["language"] != language_id.UNKNOWN
    return docs.where(told & wanted)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.without_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    groups = shingle_join.similar_components(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go.

    Characters that a removed passage cuts in two go with it, as do the
    replacement characters of such a document.
    """
    rest = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    left = suffix_dedup.without_repeated_passages(docs, carry=rest)
    text = F.col("kept").cast("string")
    text = F.when(F.size("removed") == 0, text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    made = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    left = left.select(*[made.get(name, F.col("carried")[name]).alias(name) for name in docs.columns])
    return left.where(F.trim("text") != "")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of the documents in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.word_vocabulary())


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``.

    The result of each stage is written to the working folder of the session
    and read again, so that no later stage repeats an earlier one.
    """
    docs, to = queries.table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{number}")
        docs = spark.read.parquet(f"{to}/{number}")
    return docs
