"""Removal of repeated passages, byte by byte, by a distributed merge of sorted suffixes.

A passage of ``WINDOW`` bytes is removed where a document with a smaller id
holds it too.  Equal windows start at neighbours in the sorted order of all
suffixes, which is found as follows:

1. Each window is represented by its smallest ``ANCHOR``-byte string under a
   hash.  Neighbouring windows mostly share it, so a suffix is sorted for one
   position in about fourteen.  Anchors that occur once in the whole table
   can't belong to a repeated window and are dropped, by exchanged key counts.
2. Every run of documents sorts its suffixes, sends them front-coded (the
   length of the prefix shared with the one before, then the rest), and one
   task for each range of anchors merges the runs with a loser tree.  The tree
   keeps each contender's common prefix with the last winner and compares
   only what lies behind it.
3. Merged neighbours that share an anchor are compared window by window, and
   the removed spans return to the run that holds the document.

An anchor with very many different surroundings, as in a phrase that much of
the table holds, is sorted by whole windows instead, which spreads it over
all ranges.  Of equal suffixes a run sends the one of its smallest id only.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sleighstream.llm import key_counts
from sleighstream.llm.text_bytes import joined

WINDOW = 50
ANCHOR = 24
#: Text that one run holds, about.
RUN_BYTES = 4_000_000
#: Bytes that are hashed at a time.
SLICE = 1 << 20
#: An anchor with this many surroundings, besides one for every run, is spread out.
CROWD = 5_000

_BASE = 0x9E3779B97F4A7C15
_LEFT = WINDOW - ANCHOR
_NO_ID = 2**63 - 1


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on, by doubling."""
    by_size, size, power = {1: data.astype(np.uint64) + np.uint64(1)}, 1, _BASE
    powers = {1: power}
    while size * 2 <= ANCHOR:
        half = by_size[size]
        by_size[size * 2] = half[:-size] * np.uint64(powers[size]) + half[size:]
        powers[size * 2] = powers[size] ** 2 % 2**64
        size *= 2
    out, rest = by_size[size], ANCHOR - size
    while rest:
        part = 1 << rest.bit_length() - 1
        done = ANCHOR - rest
        tail = by_size[part][done:]
        out = out[: len(tail)] * np.uint64(powers[part]) + tail
        rest -= part
    out = out ^ (out >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first, last, anchor, key): windows first to last share the anchor at that place; key is its hash."""
    outside = np.zeros(len(data), bool)
    for begin, end in zip(np.maximum(offsets[:-1], offsets[1:] - WINDOW + 1).tolist(), offsets[1:].tolist()):
        outside[begin:end] = True
    found = []
    for start in range(0, max(len(data) - WINDOW + 1, 0), SLICE):
        part = data[start : start + SLICE + WINDOW - 1]
        hashed = _hashes(part)
        low = (hashed >> np.uint64(21) << np.uint64(21)) | np.arange(len(hashed), dtype=np.uint64)
        size, least = 1, low
        while size * 2 <= _LEFT + 1:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        shift = _LEFT + 1 - size
        least = np.minimum(least[: len(least) - shift], least[shift:])
        anchor = (least & np.uint64(2**21 - 1)).astype(np.int64)
        anchor[outside[start : start + len(anchor)]] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:], len(anchor)) - 1
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        at = anchor[first]
        # Anchors have small hashes; mixed once more, they spread evenly over the key ranges.
        keys = hashed[at] * np.uint64(0x9E3779B97F4A7C15)
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found.append((first + start, last + start, at + start, keys >> np.uint64(64 - key_counts.KEY_BITS)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)


def _run(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A run's documents in a fixed order, their bytes, and where each begins."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    return table, *joined(table["text"].combine_chunks())


def _send_keys(runs: int):
    def send(table: pa.Table) -> pa.Table:
        run = table["run"][0].as_py()
        _, data, offsets = _run(table)
        first, last, anchor, keys = _windows(data, offsets)
        around = (data[first].astype(np.uint64) * np.uint64(31) + data[last + WINDOW - 1]) * np.uint64(64) + (anchor - first).astype(np.uint64)
        around = around * np.uint64(64) + (last - first).astype(np.uint64)
        surroundings = np.unique(keys << np.uint64(16) | around % np.uint64(65521)) >> np.uint64(16)
        keys, several = np.unique(keys, return_counts=True)
        _, different = np.unique(surroundings, return_counts=True)
        return key_counts.send(run, keys, np.maximum(different, np.minimum(several, 2)), runs)

    return send


def _columns(text: np.ndarray) -> list[np.ndarray]:
    """Rows of bytes as numbers of eight bytes, in reverse, as ``lexsort`` wants them."""
    text = np.pad(text, ((0, 0), (0, -text.shape[1] % 8)))
    words = np.ascontiguousarray(text).view(">u8").astype(np.uint64)
    return [words[:, i] for i in range(words.shape[1])][::-1]


SUFFIXES = "range int, run int, ids binary, places binary, shape binary, text binary, before binary, gone binary"


def _send_suffixes(runs: int):
    """The sorted suffixes of a run's repeated anchors, front-coded, one row per range.

    ``gone`` holds the spans that the run itself knows to be repeated.
    """
    crowd, parts = key_counts.level(CROWD + 2 * runs), key_counts.ranges(runs)

    def send(key: tuple, table: pa.Table, levels: pa.Table) -> pa.Table:
        if not table.num_rows or not levels.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in _schema()})
        table, data, offsets = _run(table)
        first, last, anchor, keys = _windows(data, offsets)
        distinct = np.unique(keys)
        found = key_counts.received(levels)[np.searchsorted(distinct, keys)]
        spread = np.flatnonzero(found >= crowd)
        whole = np.repeat(first[spread], last[spread] - first[spread] + 1)
        whole += np.arange(len(whole)) - np.repeat(np.cumsum(last[spread] - first[spread] + 1) - (last[spread] - first[spread] + 1), last[spread] - first[spread] + 1)
        some = (found > 0) & (found < crowd)
        kind = np.repeat([0, parts], [some.sum(), len(whole)])
        first, last, anchor = (np.concatenate([x[some], whole]) for x in (first, last, anchor))

        padded = np.concatenate([np.zeros(_LEFT, np.uint8), data, np.zeros(WINDOW, np.uint8)])
        view = np.lib.stride_tricks.sliding_window_view
        length, left = last + WINDOW - anchor, anchor - first
        suffix = np.where(np.arange(WINDOW) < length[:, None], view(padded, WINDOW)[anchor + _LEFT], 0).astype(np.uint8)
        before = np.where(np.arange(_LEFT) >= _LEFT - left[:, None], view(padded, _LEFT)[anchor], 0).astype(np.uint8)
        mixed = np.concatenate([keys[some], _mixed(suffix[len(kind) - len(whole) :])])
        part = kind + (mixed * np.uint64(parts) >> np.uint64(key_counts.KEY_BITS)).astype(np.int64)
        ids = table["id"].to_numpy()[np.searchsorted(offsets, first, side="right") - 1]

        shape = length * 64 + left
        order = np.lexsort([first, ids, *_columns(before), shape, *_columns(suffix), part])
        part, ids, first, last, length, left, suffix, before, shape = (x[order] for x in (part, ids, first, last, length, left, suffix, before, shape))
        differs = np.ones(len(order), bool)
        differs[1:] = (part[1:] != part[:-1]) | (shape[1:] != shape[:-1]) | (suffix[1:] != suffix[:-1]).any(1) | (before[1:] != before[:-1]).any(1)
        smallest = ids[np.flatnonzero(differs)][np.cumsum(differs) - 1] if len(order) else ids
        sent = ids == smallest
        gone = _merged(first[~sent], last[~sent] + WINDOW)
        part, ids, first, length, left, suffix, before = (x[sent] for x in (part, ids, first, length, left, suffix, before))
        again = ~differs[sent]  # in the same document, as all others have gone
        starts, step, count = _progressions(first, again)
        part, ids, first, length, left, suffix, before = (x[starts] for x in (part, ids, first, length, left, suffix, before))
        places = np.stack([first, step, count], 1)

        same = np.zeros(len(part), np.int64)
        if len(part) > 1:
            unlike = suffix[1:] != suffix[:-1]
            common = np.where(unlike.any(1), unlike.argmax(1), WINDOW)
            same[1:] = np.where(part[1:] == part[:-1], np.minimum(common, np.minimum(length[1:], length[:-1])), 0)
        columns = np.arange(WINDOW)
        fresh = (columns >= same[:, None]) & (columns < length[:, None])
        shape = np.stack([same, length, left], 1).astype(np.uint8)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        rows = []
        for a, b in zip(starts, [*starts[1:], len(part)]):
            cut = slice(a, b)
            rows.append((int(part[a]), key[0].as_py(), ids[cut].tobytes(), places[cut].tobytes(), shape[cut].T.tobytes(), suffix[cut][fresh[cut]].tobytes(), before[cut][np.arange(_LEFT) >= _LEFT - left[cut, None]].tobytes(), b""))
        if len(gone):
            rows.append((key[0].as_py() % parts, key[0].as_py(), b"", b"", b"", b"", b"", gone.tobytes()))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _schema())], schema=_schema()) if rows else _schema().empty_table()

    return send


def _progressions(places: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, step, count) of evenly spaced places; ``again`` marks those that may follow the one before.

    Repeated words give one suffix at thousands of such places.
    """
    gap = np.diff(places, prepend=0)
    follows = again.copy()
    follows[1:] &= ~again[:-1] | (gap[1:] == gap[:-1])
    starts = np.flatnonzero(~follows)
    count = np.diff(np.append(starts, len(places)))
    step = np.where(count > 1, gap[np.minimum(starts + 1, len(places) - 1)], 0) if len(places) else count
    return starts, step, count


def _schema() -> pa.Schema:
    numbers = [("range", pa.int32()), ("run", pa.int32())]
    return pa.schema(numbers + [(name, pa.binary()) for name in ["ids", "places", "shape", "text", "before", "gone"]])


def _mixed(windows: np.ndarray) -> np.ndarray:
    """A 48-bit hash of each whole window."""
    out = np.zeros(len(windows), np.uint64)
    for column in _columns(windows):
        out = (out ^ column) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return out >> np.uint64(64 - key_counts.KEY_BITS)


def _merged(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans (begin, end) with overlapping and touching ones joined."""
    if not len(begin):
        return np.zeros((0, 2), np.int64)
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > end[:-1])
    return np.stack([begin[new], end[np.append(new[1:], True)]], 1)


def _decoded(row: dict[str, pa.Scalar]) -> Iterator[tuple[int, bytes, tuple]]:
    """(prefix shared with the suffix before, suffix, (bytes before it, id, run, places)) in sorted order."""
    text, before = (memoryview(row[name].as_buffer()) for name in ("text", "before"))
    ids, places = (np.frombuffer(row[name].as_buffer(), np.int64) for name in ("ids", "places"))
    places, shape = places.reshape(-1, 3), np.frombuffer(row["shape"].as_buffer(), np.uint8).reshape(3, -1)
    run, suffix, at, left_at = row["run"].as_py(), b"", 0, 0
    for start in range(0, len(ids), 1000):
        part = slice(start, start + 1000)
        for same, length, left, id_, place in zip(*shape[:, part].tolist(), ids[part].tolist(), places[part].tolist()):
            end, left_end = at + length - same, left_at + left
            suffix = suffix[:same] + bytes(text[at:end])
            yield same, suffix, (bytes(before[left_at:left_end]), id_, run, place)
            at, left_at = end, left_end


def merge(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merges sorted runs of (prefix shared with the string before, string, payload) into one.

    A loser tree: each inner node keeps the loser of its match.  ``shared`` is a
    contender's common prefix with the last string that went out.  The longer
    one wins at once; equal ones are compared behind it, and never before.
    """
    size = len(runs)
    heads = [next(run, None) for run in runs]
    shared, losers, winner = [0] * size, [-1] * size, -1

    def beats(a: int, b: int) -> bool:
        """Whether run a's string goes before run b's; notes the loser's prefix in common with the winner."""
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        known, x, y = shared[a], heads[a][1], heads[b][1]
        if x == y:
            shared[a if a > b else b] = len(x)
            return a < b
        least = min(len(x), len(y))
        unlike = int.from_bytes(x[known:least]) ^ int.from_bytes(y[known:least])
        common = least - (unlike.bit_length() + 7) // 8
        first = x < y if common == least else x[common] < y[common]
        shared[b if first else a] = common
        return first

    for leaf in range(size):
        winner, node = leaf, (leaf + size) // 2
        while node:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    while winner >= 0 and heads[winner] is not None:
        yield shared[winner], *heads[winner][1:]
        heads[winner] = following = next(runs[winner], None)
        shared[winner] = following[0] if following else 0
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _repeated(group: list[tuple[bytes, tuple]]) -> Iterator[tuple[int, int, int]]:
    """(run, begin, end) of windows in suffixes with one anchor that a smaller id holds too."""
    smallest: dict[bytes, int] = {}
    texts = [before + suffix for suffix, (before, *_) in group]
    for text, (_, (_, id_, _, _)) in zip(texts, group):
        if id_ < smallest.get(text, _NO_ID + 1):
            smallest[text] = id_
    if len(smallest) > 1:
        windows: dict[bytes, int] = {}
        for text, id_ in smallest.items():
            for at in range(len(text) - WINDOW + 1):
                window = text[at : at + WINDOW]
                if id_ < windows.get(window, _NO_ID + 1):
                    windows[window] = id_
    for text, (_, (_, id_, run, place)) in zip(texts, group):
        if len(smallest) == 1 or id_ > smallest[text]:
            if id_ > smallest[text]:
                yield from _spans(run, place, 0, len(text))
            continue
        for at in range(len(text) - WINDOW + 1):
            if windows[text[at : at + WINDOW]] < id_:
                yield from _spans(run, place, at, WINDOW)


def _spans(run: int, places: list[int], at: int, length: int) -> Iterator[tuple[int, int, int]]:
    """The span of that length, ``at`` bytes behind each of the places; one span where they touch."""
    begin, step, count = places
    begin += at
    if step <= length:
        yield run, begin, begin + (count - 1) * step + length
    else:
        for i in range(count):
            yield run, begin + i * step, begin + i * step + length


def _merge_range(parts: int):
    def merge_range(table: pa.Table) -> pa.Table:
        rows = [dict(zip(table.column_names, values)) for values in zip(*table.columns)]
        spans: dict[int, array] = {}
        least = WINDOW if rows[0]["range"].as_py() >= parts else ANCHOR
        group: list[tuple[bytes, tuple]] = []

        def close() -> None:
            if len(group) > 1:
                for run, begin, end in _repeated(group):
                    spans.setdefault(run, array("q")).extend((begin, end))

        for same, suffix, where in merge([_decoded(row) for row in rows if len(row["ids"].as_buffer())]):
            if same < least:
                close()
                group = []
            group.append((suffix, where))
        close()
        out = [(run, np.frombuffer(found, np.int64).reshape(-1, 2)) for run, found in spans.items()]
        out = [(run, _merged(found[:, 0], found[:, 1]).tobytes()) for run, found in out]
        out += [(row["run"].as_py(), row["gone"].as_py()) for row in rows if len(row["gone"].as_buffer())]
        return pa.table({"run": pa.array([r for r, _ in out], pa.int32()), "spans": pa.array([s for _, s in out], pa.binary())})

    return merge_range


def _remove(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
    """The run's documents with their removed spans and the bytes that are left."""
    table, data, offsets = _run(table)
    gone = np.frombuffer(b"".join(spans["spans"].to_pylist()), np.int64).reshape(-1, 2)
    gone = _merged(gone[:, 0], gone[:, 1])
    # A span never leaves its document, but spans of neighbours may touch.
    inner = offsets[1:-1]
    cut = inner[np.searchsorted(gone[:, 0], inner) > np.searchsorted(gone[:, 1], inner, side="right")]
    gone = np.stack([np.sort(np.concatenate([gone[:, 0], cut])), np.sort(np.concatenate([gone[:, 1], cut]))], 1)
    gone = gone[gone[:, 0] < gone[:, 1]]
    kept, removed = [], []
    bounds = np.searchsorted(gone[:, 0], offsets)
    for i in range(len(offsets) - 1):
        start, end = offsets[i], offsets[i + 1]
        own = gone[bounds[i] : bounds[i + 1]]
        edges = [start, *own.ravel().tolist(), end]
        kept.append(b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"begin": a, "end": b} for a, b in (own - start).tolist()])
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    found = {"id": table["id"], "n_bytes": np.diff(offsets), "removed": pa.array(removed, span), "kept": pa.array(kept, pa.binary())}
    return pa.table(found | {"carried": table["carried"]})


def without_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", run_bytes: int = RUN_BYTES, carry: list[str] | None = None
) -> DataFrame:
    """One row per document: id, n_bytes, the removed spans (begin, end) in bytes, the kept bytes and
    a struct ``carried`` with the columns named in ``carry``.

    A byte goes if a string of 50 bytes covers it that also starts in a document with a
    smaller id; all is judged on the texts as given.  NULL counts as an empty text.
    Repeats within one document, and between rows that share an id, stay.  Rows
    without an id come after all others and count as one document.  An empty
    table gives an empty table.  ``run_bytes`` is the text that one task sorts at a time.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    carried = F.struct(F.lit(0).alias("_"), *(carry or []))
    docs = docs.select(F.coalesce(F.col(id_column), F.lit(_NO_ID)).cast("long").alias("id"), text.alias("text"), carried.alias("carried"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    runs = size // run_bytes + 1
    docs = docs.select(F.pmod(F.xxhash64("id", "text"), F.lit(runs)).cast("int").alias("run"), "id", "text", "carried")

    by_run = docs.groupBy("run")
    levels = key_counts.levels(by_run.applyInArrow(_send_keys(runs), key_counts.SENT))
    suffixes = by_run.cogroup(levels.groupBy("run")).applyInArrow(_send_suffixes(runs), SUFFIXES)
    spans = suffixes.groupBy("range").applyInArrow(_merge_range(key_counts.ranges(runs)), "run int, spans binary")
    kinds = T.StructType.fromDDL("id long, n_bytes long, removed array<struct<begin: bigint, end: bigint>>, kept binary")
    left = by_run.cogroup(spans.groupBy("run")).applyInArrow(_remove, kinds.add(docs.schema["carried"]))
    return left.select(F.nullif("id", F.lit(_NO_ID)).alias(id_column), "n_bytes", "removed", "kept", "carried")
