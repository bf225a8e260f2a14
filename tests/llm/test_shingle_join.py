import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sleighstream.llm import shingle_join
from sleighstream.llm.components import components
from tests.llm.rows import ODD, WORDS, documents, sentence


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def brute_force(rows):
    key = lambda i: 2**63 - 1 if i is None else i
    sets = []
    for i, text in rows:
        words = words_of(text)
        sets.append((key(i), {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()))
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    null = lambda i: None if i == 2**63 - 1 else i
    return sorted(((null(i), len(x), null(find(i))) for i, x in sets), key=repr)


def near_copies(count, seed=5):
    rng = random.Random(seed)
    base = [[rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(size)] for size in (1, 3, 5, 7, 9, 14, 25, 40, 60, 80, 120, 300)]
    rows = []
    for i in range(count):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(1 + len(words) // 12)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice(WORDS)]
        rows.append((i * 7 % count, rng.choice([" ", "\n", " \t"]).join(words).upper() if i % 5 == 0 else " ".join(words)))
    return rows


@pytest.mark.parametrize("run_bytes, few", [(shingle_join.RUN_BYTES, shingle_join.FEW), (20_000, 0)])
def test_components_match_brute_force(spark, run_bytes, few):
    rows = near_copies(400) + [(None if i is None else i + 1000, t) for i, t in ODD]
    found = shingle_join.similar_components(documents(spark, rows), run_bytes=run_bytes, few=few).collect()
    assert sorted((tuple(r) for r in found), key=repr) == brute_force(rows)


def test_empty_table(spark):
    assert shingle_join.similar_components(documents(spark, [])).count() == 0


def test_similar_sets_share_an_indexed_difference():
    rng = np.random.default_rng(3)
    found = 0
    for _ in range(3000):
        size = int(rng.integers(5, 200))
        base = rng.permutation(2**20)[:size].astype(np.uint64)
        x, y, centre = (np.unique(np.concatenate([base[rng.integers(0, max(size // 6, 1)) :], rng.integers(0, 2**20, rng.integers(0, size // 8 + 1), np.uint64)])) for _ in range(3))
        similar = lambda a, b: 9 * len(np.setxor1d(a, b)) <= len(a) + len(b)
        if not similar(x, y) or similar(x, centre):
            continue
        found += 1
        batch = pa.RecordBatch.from_pydict({"a": [1, 2], "b": [0, 0], "root": [1, 2], "x": [x.tobytes(), y.tobytes()], "y": [centre.tobytes()] * 2})
        rows = next(shingle_join._from_centre([batch])).to_pylist()
        outer = {r["shingle"] for r in rows if r["a"] == 1 and r["outer"]}
        assert outer & {r["shingle"] for r in rows if r["a"] == 2 and r["early"]}
    assert found > 50


def test_sets_at_the_limit_always_share_a_key():
    rng = np.random.default_rng(2)
    for _ in range(400):
        union = int(rng.integers(5, 400))
        hashes = np.unique(rng.integers(0, 2**64, union, np.uint64))
        drop = rng.permutation(len(hashes))[: len(hashes) * 20 // 100]
        cut = int(rng.integers(0, len(drop) + 1))
        x, y = np.delete(hashes, drop[:cut]), np.delete(hashes, drop[cut:])
        (a, spare_a), (b, spare_b) = shingle_join._segment_keys(x), shingle_join._segment_keys(y)
        assert len(np.intersect1d(a, b)) > max(0, min(spare_a.max(), spare_b.max()))


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(1, i) for i in range(2, 40)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 160)} | {i: 1 for i in range(2, 40)} | {71: 70, 72: 70}


def test_shingles_of_short_texts():
    count = lambda text: len(shingle_join.shingle_sets(pa.array(["x", text, None]))[1])
    assert [count(t) for t in ["", " \n", "a", "a b c d", "a b c d e", " a b c d e f ", "a a a a a a a"]] == [0, 0, 1, 1, 1, 2, 1]
    assert count(sentence(1, 30)) == 26
