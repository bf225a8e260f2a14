"""Language identification with bit-sliced Bloom filters of n-grams.

A filter holds the frequent n-grams of every language at once: each slot is a
bit mask with one bit for each language, so combining the slots that an n-gram
hashes to gives all languages that contain it.  A text's n-grams are looked up, hits
are counted for each language and corrected for the filter's false positives,
and the language with the largest corrected share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sleighstream.llm.text_bytes import joined, sums

NGRAM_BYTES = 5
SLOT_BITS = 18
HASHES = 3
#: Labelled texts that the filters of one language are fitted on, about.
TRAINING_TEXTS = 3_000
#: N-grams of each language that its filter holds, most frequent first.
NGRAMS = 12_000
UNKNOWN = "und"
#: Texts that are prepared at a time, and bytes of them that are looked up at a time.
TEXTS = 256
SLICE = 1 << 19

_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, whether the n-gram that begins at each of them counts, and where texts begin.

    Letters are lower-cased, and other ASCII characters read as spaces.
    N-grams that begin with two spaces or run past their text don't count.
    """
    data, offsets = joined(pc.utf8_lower(texts))
    data = _LETTERS[data]
    counts = data != 32
    counts[:-1] |= counts[1:].copy()
    for i in range(1, NGRAM_BYTES):
        at = offsets[1:] - i
        counts[at[at >= offsets[:-1]]] = False
    return data, counts, offsets


def _ngrams(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The n-grams that begin at these places, as numbers."""
    padded = np.zeros(end - begin + NGRAM_BYTES, np.uint64)
    part = data[begin : end + NGRAM_BYTES]
    padded[: len(part)] = part
    grams = np.zeros(end - begin, np.uint64)
    for i in range(NGRAM_BYTES):
        grams <<= np.uint64(8)
        grams |= padded[i : i + end - begin]
    return grams


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [mixed >> np.uint64(64 - SLOT_BITS - 15 * i) & np.uint64(2**SLOT_BITS - 1) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """The masks of all slots, in as many words of 64 bits as the languages need.

    The language at place i of ``languages`` has bit i % 64 of word i // 64.
    """

    languages: list[str]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """How often each language's filter claims an n-gram that it doesn't hold."""
        return np.array([(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() ** HASHES for i in range(len(self.languages))])

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many of each text's n-grams every language's filter claims, and how many there are.

        Bytes are worked through in slices, so long texts and large batches take little more memory.
        """
        data, counts, offsets = _letters(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        for at in range(0, len(data), SLICE):
            end = min(at + SLICE, len(data))
            first, last = np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, end)
            within = np.clip(offsets[first : last + 1], at, end) - at
            slots = _slots(_ngrams(data, at, end))
            for word, masks in enumerate(self.masks):
                found = masks[slots[0]]
                for slot in slots[1:]:
                    found &= masks[slot]
                found[~counts[at:end]] = 0
                for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                    hits[i, first:last] += sums((found >> np.uint64(i % 64) & np.uint64(1)).astype(np.uint8), within)
        return hits, sums(counts, offsets)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Struct (language, score, known) for each text; see ``identify``."""
        return pa.concat_arrays([self._predict(texts[at : at + TEXTS]) for at in range(0, max(len(texts), 1), TEXTS)])

    def _predict(self, texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if self.languages:
            hits, total = self.hits(texts)
            false = self.false_positives()[:, None]
            share = np.maximum(hits / np.maximum(total, 1) - false, 0) / (1 - false)
            known = np.where(letters, share.max(0), 0.0)
            score = np.where(letters, share.max(0) ** 2 / np.maximum((share**2).sum(0), 1e-12), 0.0)
            language = np.where(letters, np.array(self.languages, object)[share.argmax(0)], UNKNOWN)
        else:
            language, score, known = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score), pa.array(known)], ["language", "score", "known"])


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageFilters:
    """Filters for every language in ``language_column``; rows without a text or language are left out.

    Each language is fitted on about ``texts`` of its different texts, picked by a hash
    of the text, and within one task.  The driver gets the chosen n-grams only.  Without
    labelled text there are no filters, and every text is ``und``.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    different = F.approx_count_distinct(F.xxhash64("text"))
    known = {r["language"]: max(r["n"], 1) for r in rows.groupBy("language").agg(different.alias("n")).collect()}
    if not known:
        return LanguageFilters([], np.zeros((0, 2**SLOT_BITS), np.uint64))
    share = F.create_map(*[F.lit(x) for name, n in known.items() for x in (name, min(1.0, texts / n))])
    picked = F.pmod(F.xxhash64("text", F.lit("pick")), F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col("language")]

    def frequent(table: pa.Table) -> pa.Table:
        data, counts, _ = _letters(table["text"].combine_chunks())
        values, n = np.unique(_ngrams(data, 0, len(data))[counts], return_counts=True)
        top = np.lexsort((values, -n))[:NGRAMS]
        return pa.table({"language": table["language"][:1], "grams": pa.array([values[top].tobytes()], pa.binary())})

    once = rows.where(picked).dropDuplicates(["language", "text"])
    chosen = once.groupBy("language").applyInArrow(frequent, "language string, grams binary").collect()
    languages = sorted(r["language"] for r in chosen)
    filters = LanguageFilters(languages, np.zeros((-(-len(languages) // 64), 2**SLOT_BITS), np.uint64))
    for row in chosen:
        place = languages.index(row["language"])
        for slot in _slots(np.frombuffer(row["grams"], np.uint64)):
            filters.masks[place // 64][slot] |= np.uint64(1 << place % 64)
    return filters


def identify(docs: DataFrame, filters: LanguageFilters, text: Column) -> Column:
    """Struct (language, score, known) for each whole text.

    ``score`` is the winner's part of all languages' squared shares, 0 to 1, and ``known`` the share of
    the text's n-grams that the winner has; it is small in languages that no filter was fitted for.
    Texts that are NULL or have no letter are ``und`` with score 0; a text
    without any known n-gram gets the first language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 2 MB, whatever the data
    return F.arrow_udf(lambda texts: shared.value.predict(texts), "struct<language: string, score: double, known: double>")(text)
