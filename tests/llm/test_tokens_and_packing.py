import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sleighstream.llm import block_bpe, bpe, packing, queries
from tests.llm.rows import ODD, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [t for _, t in ODD] + [sentence(i) for i in range(9)] + [
    "It's WE'LL they'd 'tis 1234 a_b c++ <|endoftext|> tail<|startoftext|>", "ΟΔΟΣ Σας İstanbul ǅ ﬁ", "é a b c\x85d\x1ce",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_decoded_text_equal_the_library(spark, library):
    docs = documents(spark, list(enumerate(TEXTS)))
    coded = docs.select("doc_id", bpe.encode(spark, F.col("text"), PATH).alias("ids"))
    rows = coded.withColumn("decoded", bpe.decode(spark, F.col("ids"), PATH)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_digests_of_every_document(spark, library, tmp_path, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE", 4)
    documents(spark, list(enumerate(TEXTS))).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.token_round_trip(spark, str(tmp_path), PATH).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), *[hashlib.sha256(t.encode()).hexdigest() for t in texts])


def test_decoding_null_gives_null(spark):
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in ids.select(bpe.decode(spark, F.col("ids"), PATH)).collect()] == [None, ""]


@given(st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"]), max_size=40))
@settings(max_examples=300, deadline=None)
def test_any_text_is_encoded_as_by_the_library(text):
    with open(PATH, encoding="utf-8") as file:
        own = bpe.vocabulary(file.read())
    library = test_any_text_is_encoded_as_by_the_library.__dict__.setdefault("library", Tokenizer.from_file(PATH))
    assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
    with open(PATH, encoding="utf-8") as file:
        blocks = block_bpe.encoder(file.read()).encode_blocks(pa.array([text]))
    assert [ids for block in blocks for ids in block.to_pylist()] == [library.encode(text, add_special_tokens=False).ids]


@pytest.mark.parametrize("size", [1, 100, 1 << 20])
def test_blocks_of_texts_are_encoded_as_by_the_library_and_leave_nothing_behind(library, monkeypatch, size):
    monkeypatch.setattr(block_bpe, "BLOCK", size)
    monkeypatch.setattr(block_bpe, "WORDS", 3)
    texts = [*TEXTS, None, "", "\n", "aaaaaaa " + "ab" * 50 + " don't, stop'", "<|ENDOFTEXT|> <|endoftext|>"]
    with open(PATH, encoding="utf-8") as file:
        encoder = block_bpe.BlockEncoder(file.read())
    found = [ids for block in encoder.encode_blocks(pa.array(texts)) for ids in block.to_pylist()]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert not encoder.words
    assert not list(encoder.encode_blocks(pa.array([], pa.string())))


def test_encoding_a_block_takes_little_more_memory_than_its_distinct_words():
    text = " ".join(f"word{i % 1000}" for i in range(20_000))  # made up for the test
    texts = pa.array([text] * 80)
    with open(PATH, encoding="utf-8") as file:
        encoder = block_bpe.encoder(file.read())
    before, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        blocks = sum(len(block) for block in encoder.encode_blocks(texts))
    finally:
        pa.set_memory_pool(before)
    assert blocks == len(texts)
    assert pool.max_memory() < 1.5 * texts.nbytes


def assert_packed(rows, capacity):
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_every_document_is_packed_without_gaps(spark, library):
    rows = ODD + [(i, " ".join(sentence(j, 5 + i % 30) for j in range(i % 40))) for i in range(100, 400)]
    packed = packing.pack_documents(documents(spark, rows), PATH).collect()
    sequences = assert_packed(packed, packing.CAPACITY)
    pieces = {}
    for r in packed:
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    total = 0
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for n, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            assert (n, at, len(part), zlib.crc32(part.tobytes())) in pieces[i]
    assert sum(r["length"] for r in packed) == total
    assert sequences <= 1.05 * total / 2048 + 1


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 40), max_size=30))
@settings(max_examples=200, deadline=None)
def test_plans_place_every_piece_once(counts):
    plan = packing.plan(counts, 64).sort_values(["length", "rank"])
    rows = []
    for length, places in plan.groupby("length"):
        ends = [*places["rank"][1:], counts[length]]
        for place, end in zip(places.itertuples(), ends):
            rows += [{"sequence_id": place.sequence + i, "offset": place.offset, "length": length} for i in range(end - place.rank)]
    assert len(rows) == sum(counts.values())
    assert_packed(rows, 64)


def test_no_documents_give_no_sequences(spark):
    assert packing.pack_documents(documents(spark, []), PATH).count() == 0
