import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sleighstream.llm import language_id, quality, queries
from tests.llm.rows import ODD, documents

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_languages_are_recognised(spark):
    found = queries.document_languages(spark, DATA).join(spark.read.parquet(f"{DATA}/documents.parquet"), "doc_id").toPandas()
    assert len(found) == 10_000
    held_out = found[found["held_out"]]
    assert (held_out["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 3) == 1).all()
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.99
    assert found["score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    rows = ODD + [(20, "123 !? 4"), (21, "the garden and the river"), (22, "der Garten und der Fluss")]
    docs = documents(spark, rows)
    taught = spark.createDataFrame([("the and of the river", "en"), ("der und die der Fluss", "de"), (None, "en"), ("x", None)], "text string, lang string")
    filters = language_id.fit(taught)
    assert filters.languages == ["de", "en"]
    found = docs.select("doc_id", "text", language_id.identify(docs, filters, F.col("text")).alias("found")).collect()
    for row in found:
        if row["text"] is None or not any(c.isalpha() for c in row["text"]):
            assert row["found"] == ("und", 0.0, 0.0)
        else:
            assert row["found"]["language"] in ("de", "en")
    assert {r["doc_id"]: r["found"]["language"] for r in found if r["doc_id"] in (21, 22)} == {21: "en", 22: "de"}


def test_without_labelled_text_no_language_is_known(spark):
    filters = language_id.fit(spark.createDataFrame([(None, "en"), ("x", None)], "text string, lang string"))
    assert filters.predict(pa.array(["some words", None])).to_pylist() == [{"language": "und", "score": 0.0, "known": 0.0}] * 2


def test_more_languages_than_one_word_has_bits(spark):
    """Made-up languages, each with a word of its own."""
    words = {f"l{i:03}": "".join(chr(97 + i // 10**k % 10) for k in range(3)) * 2 for i in range(150)}
    taught = spark.createDataFrame([(f"{w} {w}", name) for name, w in words.items()], "text string, lang string")
    filters = language_id.fit(taught)
    found = filters.predict(pa.array(list(words.values()))).field("language").to_pylist()
    assert filters.masks.shape[0] == 3 and found == list(words)


def test_ngram_hits_match_plain_look_ups(monkeypatch):
    texts = ["Der Fluss, der Garten", None, "", "ab", "the river  and the garden " * 9, "é" * 7, "  x"]
    grams = {"de": {b"der g", b"fluss"}, "en": {b"river", b"the g", b"garde"}}
    filters = language_id.LanguageFilters(sorted(grams), np.zeros((1, 2**language_id.SLOT_BITS), np.uint64))
    for i, known in enumerate(grams.values()):
        for slot in language_id._slots(np.array([int.from_bytes(g, "big") for g in known], np.uint64)):
            filters.masks[0][slot] |= np.uint64(1 << i)
    for size in (3, 50, 1 << 19):
        monkeypatch.setattr(language_id, "SLICE", size)
        hits, total = filters.hits(pa.array(texts))
        for at, text in enumerate(texts):
            plain = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in (text or "").lower().encode())
            found = [g for i in range(len(plain) - 4) if (g := plain[i : i + 5])[:2] != b"  "]
            assert total[at] == len(found)
            assert hits[:, at].tolist() == [sum(g in known for g in found) for known in grams.values()]


def test_held_out_quality(spark):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    scores = queries.quality_scores(spark, DATA)
    assert scores.count() == 10_000
    found = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert ((found["predicted"] == 1) == (found["quality"] == 1)).mean() > 0.97
    assert found[found["quality"] == 0]["predicted"].mean() < 0.05
    assert found["score"].between(0, 1).all()


def test_good_and_unlabelled_texts_suffice(spark):
    """Without any text labelled as bad, the share of good texts is found and bad ones are told apart."""
    docs = quality.hashed(queries.table(spark, DATA, "documents").select("doc_id", "text"))
    labels = queries.table(spark, DATA, "labels").where("quality is not null")
    held_out = queries.fold("doc_id", 4) == 2
    model = quality.fit(docs.where(~held_out).join(labels.where("quality = 1"), "doc_id", "left_semi"), docs.where(~held_out))
    share = labels.agg(F.avg("quality")).first()[0]
    assert abs(model.prior - share) < 0.05
    found = docs.where(held_out).join(labels, "doc_id").select("quality", quality.score(docs, model, F.col("text")).alias("score")).toPandas()
    good, bad = (found[found["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    assert abs(found["score"].mean() - share) < 0.05


def test_nothing_to_learn_from(spark):
    nothing, some = (quality.hashed(spark.createDataFrame(rows, "text string")) for rows in ([], [("a",), (None,)]))
    for good, any_text in [(nothing, some), (some, nothing)]:
        model = quality.fit(good, any_text)
        assert [r[0] for r in some.select(quality.score(some, model, F.col("text"))).collect()] == [0.5, 0.5]
    assert 0 <= quality.fit(some, some).score(pa.array(["b"]))[0] <= 1


def test_empty_tables_give_no_rows(spark, tmp_path):
    for name, columns in [("documents", "doc_id long, text string, lang string"), ("labels", "doc_id long, quality int")]:
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).count() == queries.document_languages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.9])
def test_the_prior_is_found_for_any_share(prior):
    rng = np.random.default_rng(2)
    positive, n = rng.normal(2, 1, (3000, 4)), int(3000 * prior)
    unlabelled = np.vstack([rng.normal(2, 1, (n, 4)), rng.normal(-2, 1, (3000 - n, 4))])
    assert abs(quality.fit_samples(positive, rng.permutation(unlabelled)).prior - prior) < 0.05


def test_a_step_follows_the_gradient_of_the_risk():
    """The first step moves every weight against the slope of the risk, as plain differences give it."""
    rng = np.random.default_rng(3)
    p, u, prior = rng.normal(0.5, 1, (40, 3)), rng.normal(0, 1, (60, 3)), 0.4
    x = np.vstack([p, u])
    mean, spread = x.mean(0), x.std(0) + 0.02

    def risk(w):
        margin = [((rows - mean) / spread) @ w[:3] + w[3] for rows in (p, u)]
        minus = [1 / (1 + np.exp(-m)) for m in margin]  # the loss of calling a text good when it is bad
        return prior * (1 - minus[0]).mean() + max(0, minus[1].mean() - prior * minus[0].mean())

    slope = np.array([(risk(d) - risk(-d)) / 2e-5 for d in np.eye(4) * 1e-5])
    one = quality.minimise_risk(p, u, prior, steps=1)
    moved = one.weights * spread
    assert (np.sign(moved) == -np.sign(slope[:3])).all()


def test_the_risk_of_bad_text_never_turns_negative():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 1, (400, 5)), rng.normal(-1, 1, (400, 5))
    model = quality.minimise_risk(good[:200].astype(np.float32), np.vstack([good[200:], bad]).astype(np.float32), prior=1 / 3)
    assert (model.margin(good) > 0).mean() > 0.9 and (model.margin(bad) < 0).mean() > 0.9


def test_features_do_not_depend_on_neighbours():
    texts = [t or "" for _, t in ODD]
    together = quality.features(pa.array(texts))
    alone = np.vstack([quality.features(pa.array([t])) for t in texts])
    assert np.allclose(together, alone, atol=1e-6)
