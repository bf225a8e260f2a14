import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sleighstream.llm import queries, suffix_dedup
from tests.llm.rows import ODD, documents, sentence


def brute_force(rows, window=50):
    """Kept bytes and removed spans by row, from a table of all windows."""
    key = lambda i: 2**63 - 1 if i is None else i
    texts = [(key(i), (t or "").encode()) for i, t in rows]
    smallest = {}
    for i, text in texts:
        for at in range(len(text) - window + 1):
            part = text[at : at + window]
            smallest[part] = min(i, smallest.get(part, i))
    out = []
    for (i, _), (own, text) in zip(rows, texts):
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if smallest[text[at : at + window]] < own:
                gone[at : at + window] = b"\1" * window
        edges = [n for n in range(len(text) + 1) if (gone[n - 1] if n else 0) != (gone[n] if n < len(text) else 0)]
        out.append((i, len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    left = suffix_dedup.without_repeated_passages(documents(spark, rows), **options)
    return sorted(((r[0], r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in left.collect()), key=repr)


def near_copies(count, seed=3):
    rng = random.Random(seed)
    base = [" ".join(sentence(i * 50 + j) for j in range(12)) for i in range(4)]
    rows = []
    for i in range(count):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(["é", "x", "", "\n", "other"])
        rows.append((1000 - i if i % 2 else i, " ".join(words[rng.randrange(9) :])))
    return rows


@pytest.mark.parametrize("run_bytes", [suffix_dedup.RUN_BYTES, 9_000])
def test_removed_bytes_match_brute_force(spark, run_bytes):
    rows = near_copies(60) + [(i, t and t[:3000]) for i, t in ODD if i != 8] + [(2000, "ab" * 90), (2001, "ab" * 40 + "c"), (2002, "\x00" * 70), (2003, "\x00" * 120)]
    rows += [(2010, "is " * 200 + "end"), (2011, "so is " + "is " * 90 + sentence(1) + " is" * 60), (2012, sentence(2) * 3 + "x" + sentence(2) * 2), (2013, "x" + sentence(2) * 2)]
    assert found(spark, rows, run_bytes=run_bytes) == brute_force(rows)


def test_crowded_anchors_are_spread_over_whole_windows(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 3)
    rows = [(i, f"{sentence(i)} a phrase that every single document holds {sentence(i // 3 + 100)}") for i in range(40)]
    assert found(spark, rows, run_bytes=1_500) == brute_force(rows)


def test_odd_and_empty_tables(spark):
    assert found(spark, []) == []
    kept = {r[0]: len(r[3]) for r in found(spark, ODD)}
    assert kept[9] == 0 and kept[7] > 100_000 and kept[8] == 30_000


@given(st.lists(st.lists(st.text("ab", max_size=6), max_size=8), min_size=1, max_size=6))
def test_merging_sorts_and_gives_common_prefixes(lists):
    def common(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    runs = [sorted(x.encode() for x in words) for words in lists]
    coded = [iter([(common(r[i - 1], r[i]) if i else 0, r[i], n) for i in range(len(r))]) for n, r in enumerate(runs)]
    merged = list(suffix_dedup.merge(coded))
    strings = [s for _, s, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert [same for same, _, _ in merged] == [common(strings[i - 1], strings[i]) if i else 0 for i in range(len(strings))]


def test_keys_spread_evenly_over_ranges():
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(3000)]
    text = " ".join(rng.choices(words, k=150_000)).encode()
    *_, keys = suffix_dedup._windows(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    sizes = np.bincount((np.unique(keys) * np.uint64(64) >> np.uint64(48)).astype(int), minlength=64)
    assert sizes.min() > 0.5 * sizes.mean() and sizes.max() < 2 * sizes.mean()


def test_digests_of_what_is_left(spark, tmp_path):
    rows = near_copies(30) + [(5000, None), (5001, "é" * 90), (5002, "é" * 60)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        i: (size, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest()) for i, size, spans, kept in brute_force(rows)
    }
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in queries.repeated_passages(spark, str(tmp_path)).collect()} == expected
