import re

import numpy as np
import pytest
import xxhash

from sleighstream.llm import queries, simhash
from tests.conftest import folder
from tests.llm.rows import ODD, documents, sentence


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, distance=3):
    """The smallest position reachable from each, by comparing all pairs."""
    values = np.array(values, np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= distance
    roots = np.arange(len(values))
    while True:
        least = np.where(near, roots, len(values)).min(1)
        if (least == roots).all():
            return roots.tolist()
        roots = least


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a B\x0b c", "tab\tand  more\r\nwords İ É  x", sentence(1, 400), "same " * 9])
def test_fingerprints_follow_their_definition(text, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 7)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("group", [4096, 20, 2])
def test_links_connect_exactly_the_near_fingerprints(spark, group):
    rng = np.random.default_rng(group)
    values = [int(v) for v in rng.integers(0, 2**64, 60, np.uint64)]
    for start in values[:6]:  # chains and dense balls around some of them
        for _ in range(60):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            values.append((start if rng.random() < 0.7 else values[-1]) ^ flips)
    values = sorted(set(values))
    table = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "value long")
    found = simhash.components(simhash.links(table, group=group)).collect()
    root = {r["node"] % 2**64: r["root"] % 2**64 for r in found}
    groups, expected = {}, {}
    for v, r in zip(values, plain_components(values)):
        groups.setdefault(root.get(v, v), []).append(v)
        expected.setdefault(r, []).append(v)
    assert sorted(groups.values()) == sorted(expected.values())


def test_last_segments_tell_all_patterns_apart():
    """So that a group by the shortest segments holds few fingerprints, however many there are."""
    for begin in range(0, 64, 4):
        rows = {tuple((x << begin ^ p & 15 << begin).bit_count() for p in simhash.PIVOTS) for x in range(16)}
        assert len(rows) == 16


def test_odd_documents_get_a_component(spark):
    found = simhash.similar_components(documents(spark, ODD)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(i) for i, _ in ODD)
    component = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"]}
    assert component == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 7}
    assert sorted(r["component_id"] for r in found if r["doc_id"] is None) == [1, 4]
    assert simhash.similar_components(documents(spark, [(None, "a"), (None, "a")])).select("component_id").distinct().collect() == [(None,)]
    assert simhash.similar_components(documents(spark, ODD).limit(0)).count() == 0


def test_whole_table_matches_comparing_all_pairs(spark):
    docs = sorted(tuple(r) for r in queries.table(spark, folder("sf0.001"), "documents").select("doc_id", "text").collect())
    values = [plain_fingerprint(text) for _, text in docs]
    expected = [(i, f"{v:016x}", docs[root][0]) for (i, _), v, root in zip(docs, values, plain_components(values))]
    found = queries.fingerprint_groups(spark, folder("sf0.001")).select("doc_id", "fingerprint", "component_id")
    assert sorted(tuple(r) for r in found.collect()) == expected
