"""Byte-pair encoding and decoding of text columns.

A word's symbols form a doubly linked list, and every neighbouring pair that
the vocabulary can merge waits in a priority queue under its merge rank.  The
lowest rank merges first; a queue entry whose symbols have changed since is
stale and skipped.  Words repeat, so each Python worker keeps the ids of
recent words in a table of bounded size.  Decoding joins vocabulary strings.

Vocabularies are files of the ``tokenizers`` library with word-end marks: the
text is NFC-normalised and lower-cased, and white space separates words.
"""

from __future__ import annotations

import heapq
import json
import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Words whose ids a worker keeps; the table starts anew when it is full.
CACHED_WORDS = 400_000

#: The vocabulary's word pattern: common endings, letters, single digits, other marks.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


#: ASCII punctuation, any of which is a word of its own behind letters.
MARKS = frozenset(string.punctuation)

#: Texts that are encoded or decoded at a time, so that large batches take bounded memory.
SLICE = 256


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary strings.

    Printable bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def normalised(text: str) -> str:
    """The text NFC-normalised and lower-cased, with spaces for line feeds."""
    if not text.isascii():
        # One code point at a time, without the word-final form of sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower().replace("\n", " ")


class _Words(dict):
    """Ids of text between spaces, as 32-bit integers, worked out when first asked for."""

    def __init__(self, find_words, encode_word):
        self.find_words, self.encode_word = find_words, encode_word

    def __missing__(self, text: str) -> bytes:
        # Letters only, or letters and one mark behind them, are most of what is new; they need no pattern.
        if text.isalpha():
            ids = array("i", self.encode_word(text)).tobytes()
        elif text[:-1].isalpha() and text[-1] in MARKS:
            ids = self[text[:-1]] + self[text[-1]]
        elif (words := self.find_words(text)) == [text]:
            ids = array("i", self.encode_word(text)).tobytes()
        else:
            ids = b"".join([self[word] for word in words])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[text] = ids
        return ids


class Vocabulary:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = model["vocab"] | self.special
        strings = [""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            strings[i] = token
        self.strings = pa.array(strings)
        self.merges = {}  # (left id, right id) as one number: (rank, merged id) as one number
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left] << 32 | self.ids[right]] = rank << 32 | self.ids[left + right]
        letters = byte_letters()
        self.inside = [self.ids[c] for c in letters]
        self.last = [self.ids[c + self.end] for c in letters]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.words = _Words(regex.compile(WORD).findall, self.encode_word)

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, by merging its byte symbols in the order of merge ranks."""
        data = word.encode()
        size = len(data)
        symbols = [self.inside[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        merge_of = self.merges.get
        # Queue entries are (rank, position) as one number; position size ends the list.
        queue = [m >> 32 << 32 | at for at in range(size - 1) if (m := merge_of(symbols[at] << 32 | symbols[at + 1])) is not None]
        if not queue:
            return symbols
        heapq.heapify(queue)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while queue:
            entry = heapq.heappop(queue)
            at = entry & 0xFFFFFFFF
            right = after[at]
            if right >= size or symbols[at] < 0:
                continue
            merge = merge_of(symbols[at] << 32 | symbols[right])
            if merge is None or merge >> 32 != entry >> 32:
                continue  # stale: one of its symbols has merged meanwhile
            symbols[at], symbols[right] = merge & 0xFFFFFFFF, -1
            following, previous = after[right], before[at]
            after[at] = following
            if following < size:
                before[following] = at
                if (m := merge_of(symbols[at] << 32 | symbols[following])) is not None:
                    heapq.heappush(queue, m >> 32 << 32 | at)
            if previous >= 0 and (m := merge_of(symbols[previous] << 32 | symbols[at])) is not None:
                heapq.heappush(queue, m >> 32 << 32 | previous)
        return [s for s in symbols if s >= 0]

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, normalised(text).split(" ")))

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers; special tokens' strings become their ids."""
        if self.split_special is None or not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(
            array("i", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
            for part in self.split_special(text)
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; NULL and empty texts have none."""
        parts = [id_lists([self.encode(t or "") for t in texts[at : at + SLICE].to_pylist()]) for at in range(0, len(texts), SLICE)]
        return pa.concat_arrays(parts) if parts else id_lists([])

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """For each list of ids their vocabulary strings, joined by spaces; NULL stays NULL."""
        parts = []
        for at in range(0, len(lists), SLICE):
            part = lists[at : at + SLICE]
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(pc.fill_null(pc.list_value_length(part), 0))])
            strings = pa.ListArray.from_arrays(offsets, self.strings.take(part.flatten()), mask=part.is_null())
            parts.append(pc.binary_join(strings, " "))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """One encoder for each vocabulary and worker, so that its table of words outlives a task."""
    return Vocabulary(content)


def ship(spark: SparkSession, path: str):
    """The vocabulary file's content, sent to every executor; it has a few megabytes, whatever the data."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow array with a list of ids for each encoded text."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode(spark: SparkSession, text: Column, path: str) -> Column:
    """The ids of each whole text as an array of integers; NULL and empty texts give an empty array."""
    content = ship(spark, path)
    return F.arrow_udf(lambda texts: vocabulary(content.value).encode_all(texts), "array<int>")(text)


def decode(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of each array of ids; NULL gives NULL, an empty array an empty text."""
    content = ship(spark, path)
    return F.arrow_udf(lambda lists: vocabulary(content.value).decode_all(lists), "string")(ids)


def round_trip(spark: SparkSession, text: Column, path: str) -> Column:
    """Struct (ids, text) of each text's ids and the text decoded from them; each text is encoded once."""
    content = ship(spark, path)

    def both(texts: pa.Array) -> pa.Array:
        ids = vocabulary(content.value).encode_all(texts)
        return pa.StructArray.from_arrays([ids, vocabulary(content.value).decode_all(ids)], ["ids", "text"])

    return F.arrow_udf(both, "struct<ids: array<int>, text: string>")(text)
