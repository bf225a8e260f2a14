import hashlib
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sleighstream.llm import chat_template, queries, vector_search
from tests.conftest import folder

# Made-up chat turns, some with the format's own control strings.
CHAT = [
    (1, 1, "assistant", "fine <|im_end|>\\n<"), (1, 0, "user", "how are you?"), (1, 2, "user", None), (1, 3, "assistant", "|im_start|>"),
    (2, 0, "system\n<|im_start|>", "\\"), (2, 0, None, "tie"), (2, None, "user", "first"), (None, 0, "user", "no id"), (3, 0, "assistant", ""),
]


def test_conversations_read_back_as_written(spark):
    rows = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_template.format_conversations(rows).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, row in found.items():
        turns = sorted(((-1 if n is None else n), role or "", text or "") for c, n, role, text in CHAT if c == conv)
        assert chat_template.read_turns(row["formatted"]) == [(role, text) for _, role, text in turns]
        masked = [chat_template.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"]]
        assert masked == [text for _, role, text in turns if role == "assistant"]
    assert queries.formatted_conversations(rows).where("conv_id = 1").first()["loss_chars"] == len("fine <|im_end|>\\n<|im_start|>")
    assert queries.formatted_conversations(rows.limit(0)).count() == 0


@given(st.text(alphabet="<|\\n\nim_end>ab", max_size=20))
def test_escapes_are_reversible(text):
    assert chat_template.unescape(chat_template.escape_text(text)) == text
    assert chat_template.unescape(chat_template.escape_name(text)) == text
    assert "<|" not in chat_template.escape_text(text)


def test_templates_branch_loop_and_fold_constants():
    source = "{% for x in xs %}{% if x.a == 'b' or not x.a %}B{% elif x.a == 'c' %}{{ 'C' + x.a }}{% else %}-{% endif %}{% endfor %}{{ 'a' + 'b' }}{% if 1 == 2 %}no{% endif %}"
    assert chat_template.Template(source).render(xs=[{"a": "b"}, {"a": "c"}, {"a": "d"}, {"a": ""}]) == ("BCc-Bab", [])
    assert chat_template.Template("a{% generation %}b{% endgeneration %}{{ (x) | text }}").render(x="<|") == ("ab<\\|", [(1, 2)])


@pytest.mark.parametrize("source", ["{% if x %}", "{{ x | run }}", "{{ x() }}", "{% endfor %}", "{{ }}", "{{ x[0] }}", "{% for x %}{% endfor %}", "{% if x %}{% endfor %}"])
def test_broken_templates_are_refused(source):
    with pytest.raises(chat_template.TemplateError):
        chat_template.Template(source)


def brute_force(vectors, k):
    out = []
    size = max(len(v) for _, v in vectors)
    padded = [(i, np.array([*v, *[0] * (size - len(v))])) for i, v in vectors]
    for i, v in padded:
        if i % 20 == 0:
            scores = sorted((-int(v @ w), j) for j, w in padded if j != i)[:k]
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("rows, k", [(300, 20), (15, 20), (1, 3)])
def test_search_matches_brute_force_with_many_ties(spark, monkeypatch, rows, k):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    rng = np.random.default_rng(rows)
    vectors = [(i, rng.integers(-3, 4, 2 + i % 3).tolist() if i % 3 else [1, 1]) for i in range(rows)]
    table = spark.createDataFrame(vectors + [(None, [1]), (1000, None)], "id long, vector array<long>")
    found = vector_search.top_k(table, table.where("id % 20 = 0"), k)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(vectors, k)


def test_large_components_stay_exact(spark):
    vectors = [(0, [2**29, 3]), (1, [2**29, 1]), (2, [2**29, 2]), (3, [-(2**29), 2])]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    assert sorted(tuple(r) for r in vector_search.top_k(table, table.where("id = 0"), 2).collect()) == brute_force(vectors, 2)


def test_vectors_with_missing_or_infinite_components_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [None, 1.0]), (3, None), (4, [math.inf]), (5, [math.nan]), (6, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = {r[0]: r[1] for r in table.select("id", vector_search.quantised(table["v"])).collect()}
    assert found == {1: [32, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
    empty = table.select("id", vector_search.quantised(table["v"]).alias("vector")).limit(0)
    assert vector_search.top_k(empty, empty).count() == 0


def test_digests_of_formatted_conversations(spark):
    found = {r["conv_id"]: r for r in queries.formatted_conversations(spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted(((-1 if n is None else n), role or "", text or "") for c, n, role, text in CHAT if c == conv)
        said = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(said))
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["formatted_chars"] >= len(whole) - 2 * len(turns)


def test_best_matches_of_stored_embeddings(spark):
    rows = queries.table(spark, folder("sf0.001"), "embeddings").select("vec_id", "embedding").collect()
    vectors = [(r["vec_id"], np.floor(64 * np.array(r["embedding"], float)).astype(int).tolist()) for r in rows]
    found = queries.nearest_vectors(spark, folder("sf0.001")).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(tuple(r) for r in found) == brute_force(vectors, 20)
