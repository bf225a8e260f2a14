import corpus_pipeline
from tests.llm.rows import ODD, documents, sentence


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    shared = " ".join(sentence(i) for i in range(90000, 90004))
    clean = [(i, " ".join(sentence(10000 + i * 40 + j) for j in range(20))) for i in range(10, 30)]
    copies = [(40, clean[0][1].replace(" ", "\n")), (41, clean[1][1] + " and one more word"), (42, "12 34 !")]
    passages = [(50, f"{sentence(5000, 40)} {shared} é"), (51, f"{sentence(6000, 40)} {shared} ü {sentence(6001)}")]
    docs = documents(spark, clean + copies + passages + ODD)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}

    assert not left["language"].keys() & {1, 2, 3, 42}
    assert 40 in left["language"] and 40 not in left["exact copies"]
    assert 41 in left["exact copies"] and 41 not in left["near copies"]
    assert shared in left["repeated passages"][50] and shared not in left["repeated passages"][51]
    assert all(left["repeated passages"][i] == text for i, text in clean)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == left["repeated passages"].keys()


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_known_languages_stay(spark, tmp_path):
    taught = [(i, sentence(i, 30), "en") for i in range(40)] + [(i, sentence(i, 30)[::-1], "ne") for i in range(40, 80)]
    other = [(90, "Шла Саша по шоссе и сосала сушку, а потом пошла домой", None), (91, "qzxjv wqkzx jjqxv " * 5, None), (92, "Ok.", None)]
    docs = spark.createDataFrame(taught + other, "doc_id long, text string, lang string")
    left = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()}
    assert left == {*range(80), 92}
    left = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, str(tmp_path), ["ne"]).collect()}
    assert left - {92} == {*range(40, 80)}


def test_one_of_several_equal_rows_stays(spark, tmp_path):
    docs = documents(spark, [(1, "a  b"), (1, "a b"), (1, "other"), (None, "a b"), (None, "c"), (None, "c"), (2, "a\nb")])
    left = corpus_pipeline.exact_copies(spark, docs, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["text"].split()[0]) for r in left) == [("1", "a"), ("1", "other"), ("None", "c")]
