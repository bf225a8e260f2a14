import hashlib
import re

import pytest

from sleighstream.llm import exact_dedup, line_dedup
from tests.llm.rows import ODD, documents, sentence

COPIES = [(i, sentence(i % 4).replace(" ", "  \n" if i % 3 else " ")) for i in range(20, 44)]


def expected_classes(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    out = []
    for (i, _), text in zip(rows, texts):
        ids = [j for (j, _), other in zip(rows, texts) if other == text]
        keep = min((j for j in ids if j is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_classes_match_brute_force_even_when_chunk_hashes_collide(spark, hash_bits):
    rows = ODD + COPIES
    found = exact_dedup.duplicate_classes(documents(spark, rows), hash_bits=hash_bits).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected_classes(rows)


def test_chunks_cover_the_text():
    java = re.compile(exact_dedup.CHUNK.replace("(?s)", ""), re.S)
    for text in ["", "a", "x" * 9000, "Who. Are you? " * 900, " ".join(sentence(i) for i in range(99))]:
        assert "".join(java.findall(text)) == text


def test_without_duplicates_keeps_columns_and_one_row_of_each_text(spark):
    docs = documents(spark, COPIES)
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({min(i for i, t in COPIES if t.split() == u.split()) for _, u in COPIES})


def test_empty_tables(spark):
    assert exact_dedup.duplicate_classes(documents(spark, [])).count() == 0
    assert line_dedup.without_repeated_lines(documents(spark, [])).count() == 0


def expected_lines(rows):
    first, texts = {}, {}
    for i, text in rows:
        lines = (text or "").split("\n")
        texts[i] = lines
        for at in range(len(lines) - 2):
            if "".join(lines[at : at + 3]).strip(" "):
                first[tuple(lines[at : at + 3])] = min(first.get(tuple(lines[at : at + 3]), (i, at)), (i, at))
    out = {}
    for i, lines in texts.items():
        gone = set()
        for at in range(len(lines) - 2):
            home = first.get(tuple(lines[at : at + 3]))
            if home and home != (i, at):
                gone |= set(range(max(at, home[1] + 3) if home[0] == i else at, at + 3))
        out[i] = (len(lines), len(gone), "\n".join(x for n, x in enumerate(lines) if n not in gone))
    return out


def test_later_passages_go_and_first_ones_stay(spark):
    passage = [sentence(i) for i in range(5)]
    rows = [
        (1, "\n".join([sentence(50), *passage, sentence(51)])), (2, "\n".join([sentence(52), *passage[1:4], sentence(53)])),
        (3, "\n".join(passage[:2])), (4, "\n".join(["same"] * 9)), (5, "\n\n\n\n\n"), (6, None), (7, ""),
        (8, "\n".join([*passage, "between", *passage])), (9, "\n\n\n\n\n"), (10, "\n".join(["same"] * 4)),
    ]
    found = {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in line_dedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert found == expected_lines(rows)
    assert found[4][2] == "same\nsame\nsame" and found[2][1] == 3 and found[8][2] == "between"


def test_odd_rows_keep_their_lines(spark):
    found = line_dedup.without_repeated_lines(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and all(r["n_removed"] == 0 for r in found)
