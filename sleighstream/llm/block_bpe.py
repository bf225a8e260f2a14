"""Byte-pair encoding of blocks of texts, by merging the symbols of many words at once.

Every distinct word of a block is encoded once, in arrays of words of equal length.
In each step all words merge their pair of lowest rank, the leftmost of equal ones, so
each loses one symbol and the arrays stay dense; words without such a pair are done.
Nothing is kept from one block to the next, so a worker's memory doesn't grow with the
words it has met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sleighstream.llm import bpe

#: Bytes of text whose distinct words are encoded together, bytes that are split into words
#: at a time, and words of one length that are merged at a time.
BLOCK = 16 << 20
SLICE = 1 << 20
WORDS = 1 << 13
#: Longer words are merged one by one.
LONGEST = 40
SLOT_BITS = 20


def _looked_up(slices: Iterable[pa.ListArray], encode: Callable[[pa.Array], pa.ListArray]) -> Iterator[pa.ListArray]:
    """The ids of all strings of each list in a row, slice by slice; ``encode`` gets every distinct string once.

    Only the distinct strings of all slices are in memory together, and a number for each string.
    """
    coded, offsets = [], []
    for lists in slices:
        coded.append(lists.flatten().dictionary_encode())
        offsets.append(lists.offsets)
    coded = pa.chunked_array(coded).unify_dictionaries().chunks
    ids = encode(coded[0].dictionary)
    for words, bounds in zip(coded, offsets):
        found = ids.take(words.indices)
        yield pa.ListArray.from_arrays(found.offsets.take(bounds), found.values)


def _begins(sizes: np.ndarray, most: int) -> list[int]:
    """Where to cut a row of texts, so that each part has about ``most`` bytes or a single text."""
    return np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // most, prepend=-1)).tolist()


class PairRanks:
    """Ranks of pairs of ids; pairs that don't merge have the rank ``none``."""

    def __init__(self, merges: dict[int, int]):
        self.pairs = np.array([*merges, -1], np.int64)
        self.none = len(merges)
        self.merged = np.array([m & 0xFFFFFFFF for m in merges.values()], np.int32)
        self.tables, left, factor = [], np.arange(self.none), 0x9E3779B97F4A7C15
        while len(left):  # pairs that others displace go to a further table
            table = np.full(1 << SLOT_BITS, self.none, np.int32)
            slots = self._slots(self.pairs[left], np.uint64(factor))
            table[slots] = left
            self.tables.append((np.uint64(factor), table))
            left, factor = left[table[slots] != left], factor * 0xD1342543DE82EF95 % 2**64

    def _slots(self, pairs: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (pairs.view(np.uint64) * factor >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        ranks = np.full(pairs.shape, self.none, np.int32)
        for factor, table in self.tables:
            found = table[self._slots(pairs, factor)]
            np.copyto(ranks, found, where=self.pairs[found] == pairs)
        return ranks


class BlockEncoder(bpe.Vocabulary):
    """Encodes whole Arrow arrays of texts with one vocabulary."""

    def __init__(self, content: str):
        super().__init__(content)
        self.ranks = PairRanks(self.merges)
        self.first_symbols, self.last_symbols = np.array(self.inside, np.int32), np.array(self.last, np.int32)

    def _merge(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of equal length, -1 behind the last one, and how many each has."""
        done, sizes = np.full(symbols.shape, -1, np.int32), np.ones(len(symbols), np.int64)
        words, ranks = np.arange(len(symbols)), self.ranks(symbols[:, :-1], symbols[:, 1:])
        while (width := symbols.shape[1]) > 1 and len(words):
            at = ranks.argmin(1)
            rank = ranks[np.arange(len(words)), at]
            if (end := rank == self.ranks.none).any():
                done[words[end], :width], sizes[words[end]] = symbols[end], width
                words, symbols, ranks, at, rank = (x[~end] for x in (words, symbols, ranks, at, rank))
            row = np.arange(len(words))
            symbols[row, at] = self.ranks.merged[rank]
            later = np.arange(width - 1) > at[:, None]
            symbols = np.where(later, symbols[:, 1:], symbols[:, :-1])
            ranks = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            i = row[at > 0]
            ranks[i, at[i] - 1] = self.ranks(symbols[i, at[i] - 1], symbols[i, at[i]])
            i = row[at < width - 2]
            ranks[i, at[i]] = self.ranks(symbols[i, at[i]], symbols[i, at[i] + 1])
        done[words, : symbols.shape[1]] = symbols
        return done, sizes

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word; special tokens stand behind a line feed, and the empty word has none."""
        begins = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        lengths = np.diff(begins)
        special = pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)
        alone = special | (lengths > LONGEST)
        order, ids, sizes = [np.flatnonzero(lengths == 0)], [], [np.zeros((lengths == 0).sum(), np.int64)]
        for length in np.unique(lengths[~alone & (lengths > 0)]).tolist():
            same = np.flatnonzero(~alone & (lengths == length))
            for at in range(0, len(same), WORDS):
                some = same[at : at + WORDS]
                text = data[begins[some][:, None] + np.arange(length)]
                symbols = self.first_symbols[text]
                symbols[:, -1] = self.last_symbols[text[:, -1]]
                merged, n = self._merge(symbols)
                order.append(some)
                ids.append(merged[merged >= 0])
                sizes.append(n)
        for i in np.flatnonzero(alone).tolist():
            word = words[i].as_py()
            ids.append(np.array([self.special[word[1:]]] if special[i] else self.encode_word(word), np.int32))
            order.append([i])
            sizes.append([len(ids[-1])])
        order = np.concatenate(order).astype(np.int64)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ends = np.cumsum(np.concatenate([[0], *sizes]))
        values = np.concatenate([np.zeros(0, np.int32), *ids])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)).take(pa.array(place))

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """The ids of each part, which may hold any number of words."""
        # Letters only, or letters and one mark behind them, are most parts; they need no look at each.
        spaced = pc.replace_substring_regex(parts, r"^(\pL+)([[:punct:]])$", r"\1 \2")
        other = pc.invert(pc.match_substring_regex(spaced, r"^(\pL+( [[:punct:]])?|\n.*)$"))
        found = [" ".join(self.words.find_words(part)) for part in spaced.filter(other).to_pylist()]
        words = pc.split_pattern(pc.replace_with_mask(spaced, other, pa.array(found, pa.string())), " ")
        return next(_looked_up([words], self._encode_words))

    def _spaced(self, text: str) -> str:
        """The normalised text; special tokens stand apart behind a line feed, which no other part has."""
        if self.split_special is None or not any(token in text for token in self.special):
            return bpe.normalised(text)
        return " ".join(["\n" + part if part in self.special else bpe.normalised(part) for part in self.split_special(text)])

    def _split(self, texts: pa.Array, sizes: np.ndarray) -> Iterator[pa.ListArray]:
        """The parts between spaces of each normalised text, a slice of texts at a time."""
        begins = _begins(sizes, SLICE)
        for begin, end in zip(begins, [*begins[1:], len(texts)]):
            spaced = pa.array([self._spaced(t.as_py() or "") for t in texts[begin:end]], pa.string())
            yield pc.split_pattern(spaced, " ")

    def encode_blocks(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, some texts at a time; NULL and empty texts have none."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        begins = _begins(sizes, BLOCK)
        for begin, end in zip(begins, [*begins[1:], len(texts)]):
            yield from _looked_up(self._split(texts[begin:end], sizes[begin:end]), self._encode_parts)
            pa.default_memory_pool().release_unused()  # else an idle worker keeps it


@lru_cache(maxsize=2)
def encoder(content: str) -> BlockEncoder:
    """One encoder for each vocabulary and worker."""
    return BlockEncoder(content)
