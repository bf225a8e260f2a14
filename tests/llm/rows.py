"""Small document tables for the tests, odd rows included."""

from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone apple under green light paper window seven garden cloud silver market bridge winter".split()


def sentence(seed: int, words: int = 12) -> str:
    """Made-up text that differs for each seed."""
    picked = [WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str(seed * 31 + i) for i in range(words)]
    return " ".join(picked).capitalize() + "."


def documents(spark, rows):
    """Documents from (doc_id, text) pairs, with columns whose names operators may use themselves."""
    data = [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows]
    extra = {name: F.lit("own") for name in ["id", "hash", "lines", "chunks", "key", "score", "run", "kept", "_kept_id", "length"]}
    return spark.createDataFrame(data, DOCUMENT).withColumns(extra)


#: NULL and empty texts, white space only, repeated rows, missing and repeated ids, a very long text.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "one"), (None, None), (6, "\x00 odd \U0001f600 é"),
    (7, " ".join(sentence(i) for i in range(3000))), (8, "x" * 30000), (9, " ".join(sentence(i) for i in range(3000))),
]
