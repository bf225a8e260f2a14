"""Jobs over a folder of tables: documents, labels, conversations and embeddings.

Each applies one operator of this package to its whole table.  ``tokenizer``
arguments name a vocabulary file; the default is ``word_bpe_49k.json`` in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sleighstream.llm import (
    bpe, chat_template, exact_dedup, filter_audit, language_id, line_dedup, packing, quality, shingle_join, simhash, suffix_dedup,
    vector_search, whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(identifier: str, folds: int) -> Column:
    """A stable fold for each row, from a checksum of its id as text."""
    return F.crc32(F.col(identifier).cast("string")) % folds


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return exact_dedup.duplicate_classes(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of three or more lines that stood earlier in the corpus."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = tokenizer or word_vocabulary()
    done = table(spark, folder, "documents").select("doc_id", bpe.round_trip(spark, F.col("text"), path).alias("done"))
    return done.select(
        "doc_id",
        F.size("done.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("done.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("done.text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good text; a quarter of the ids is held out from learning.

    Only labels of good documents are used.  Without any, all scores are 0.5.
    """
    docs = quality.hashed(table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    model = quality.fit(docs.where(~held_out).join(good, "doc_id", "left_semi"), docs)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(docs, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives: turns, and the text under the loss mask."""
    def read(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, masked in zip(formatted.to_pylist(), spans.to_pylist()):
            turns = chat_template.read_turns(text)
            loss = "".join(chat_template.unescape(text[s["start"] : s["end"]]) for s in masked)
            digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
            out.append((len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        columns = zip(*out) if out else [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    kind = "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>"
    done = chat_template.format_conversations(rows)
    return done.select("conv_id", F.arrow_udf(read, kind)("formatted", "loss_spans").alias("_read")).select("conv_id", "_read.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a third of the ids is held out from learning.

    Without labelled documents to learn from, all are ``und`` with score 0.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    filters = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(docs, filters, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth vector id among all vectors."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.quantised(F.col("embedding")).alias("vector")
    )
    found = vector_search.top_k(vectors, vectors.where(F.col("id") % 20 == 0), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer or word_vocabulary())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte passages that an earlier one holds."""
    left = suffix_dedup.without_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.similar_components(table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's 64-bit fingerprint and the group of near copies that it belongs to."""
    return simhash.similar_components(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they can run in.

    A: fewer than 50 words; B: under 65 % distinct words; C: over 5 % capital letters;
    D: markup characters; E: the text of a document with a smaller id.
    """
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    words = F.filter(F.split("text", r"[ \t-\r]+"), lambda word: word != "")
    docs = docs.withColumn("words", words).select(
        "doc_id",
        "part",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 50).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 5 * F.length("text")).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("markup"),
    )
    docs = filter_audit.with_copies_marked(docs, "digest", "doc_id", "copied")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failures = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("markup"), "E": F.col("copied")}
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    found = filter_audit.audit(docs.join(labels, "doc_id", "left"), failures, F.col("part"), losses)
    return found.drop("filter")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four directions in which the embeddings deviate most, scaled to unit variance."""
    vectors = table(spark, folder, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding"), 256).alias("vector"))
    model = whitening.fit(vectors, components=4)
    explained = F.element_at(F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances] or [F.lit(0.0)]), F.col("component"))
    return whitening.whiten(vectors, model, "vec_id").select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
