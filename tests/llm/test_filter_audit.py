import re
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

from sleighstream.llm import filter_audit, queries
from tests.conftest import folder
from tests.llm.rows import ODD, documents


def applied_in_order(rows, names, losses):
    """Runs the filters over (part, failed names, lost-if flags) one after another, in every order."""
    out, removed_by = {}, {}
    for part in {p for p, _, _ in rows}:
        own = [(failed, flags) for p, failed, flags in rows if p == part]
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                fails = sum(name in failed for failed, _ in own)
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), fails - len(gone) - sum(name in failed for failed, _ in left),
                    sum(set(failed) == {name} for failed, _ in own), *[sum(flags[i] for _, flags in gone) for i in range(losses)],
                )
    return {(part, order, step): (*v, removed_by[part, order[step - 1]]) for (part, order, step), v in out.items()}


def test_path_counts_cover_every_order():
    for filters in range(1, 7):
        reach, leave = filter_audit.path_counts(filters)
        assert reach[-1] == leave[0] == factorial(filters)
        for i in range(filters):  # every order uses exactly one edge of each filter
            assert sum(reach[s] * leave[s | 1 << i] for s in range(1 << filters) if not s >> i & 1) == factorial(filters)


def test_small_table_matches_running_the_filters(spark):
    rows = [("x", "A", (True,)), ("x", "AB", (False,)), ("x", "AB", (True,)), ("x", "", (False,)), (None, "BC", (True,)), ("y", "", (False,))]
    table = spark.createDataFrame([(p, f, *flags) for p, f, flags in rows], "source string, fails string, lost boolean")
    failures = {name: F.nullif(F.col("fails"), F.lit("")).contains(name) for name in "ABC"}  # NULL where nothing fails
    found = filter_audit.audit(table, failures, F.col("source"), {"lost": F.col("lost")}).drop("filter")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == applied_in_order(rows, "ABC", 1)
    assert filter_audit.audit(table.limit(0), failures, F.col("source")).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit(table, {}, F.col("source"))


def test_later_copies_are_marked(spark):
    docs = documents(spark, ODD).drop("key")
    found = filter_audit.with_copies_marked(docs.select("doc_id", "text"), "text", "doc_id", "copied")
    marks = sorted((str(r["doc_id"]), r["copied"]) for r in found.collect())
    ids = {"5": True, "9": True}
    assert marks == sorted((str(i), ids.get(str(i), i is None)) for i, _ in ODD)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_filters_match_plain_text_rules(spark, name):
    docs = queries.table(spark, folder(name), "documents").select("doc_id", "text", "source").collect()
    labels = {}
    for r in queries.table(spark, folder(name), "labels").collect():
        old = labels.get(r["doc_id"], (0, 0))
        labels[r["doc_id"]] = (max(old[0], r["quality"] or 0), max(old[1], r["toxic"] or 0))
    first = {}
    for r in docs:
        text = r["text"] or ""
        if r["doc_id"] is not None:
            first[text] = min(first.get(text, r["doc_id"]), r["doc_id"])
    rows = []
    for r in docs:
        text = r["text"] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        failed = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        failed += "E" * (text in first and first[text] != r["doc_id"])
        good, toxic = labels.get(r["doc_id"], (0, 0))
        rows.append((r["source"] or "", failed, (good == 1, toxic == 1)))
    found = queries.filter_interactions(spark, folder(name)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == applied_in_order(rows, "ABCDE", 2)
    assert len(found) == 600 * len({p for p, _, _ in rows})
