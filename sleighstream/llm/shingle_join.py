"""Documents that share most of their word shingles, found without comparing all pairs.

A document is the set of its five-word shingles.  Sets of similar size form a
band, and each band cuts the universe of shingle hashes into segments.  Two
sets that are similar enough differ in few shingles, so they must agree on
some segments:

* Large sets get more segments than they can differ in.  Each set then leaves
  out its most frequent segments, as many as there are spare ones; two similar
  sets still share the rarest segment that they have in common.
* Small sets get half as many, larger segments.  These are indexed whole and
  with each single shingle left out, so that a segment may differ by one.

How frequent a segment is decides which ones are worth indexing, and segments
that occur once are not indexed at all.  Sets that meet in a segment are then
compared exactly, first with the most typical set there.  In segments of many
sets, those that this leaves apart are told apart by how they differ from the
typical set: only sets that share enough of their differences can be similar.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sleighstream.llm import key_counts
from sleighstream.llm.components import components
from sleighstream.llm.text_bytes import joined
from sleighstream.session import cut_lineage

WORDS = 5
#: Sets link at this percentage of shared shingles.
SIMILAR = 80
#: Sets above this size are indexed by whole segments only.
SMALL = 64
#: Up to so many sets in one segment are compared with each other directly.
FEW = 8
#: Text that one run holds, about.
RUN_BYTES = 4_000_000

_NO_ID = 2**63 - 1
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _ODD), dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; fewer than five words give one hash, none give none."""
    data, offsets = joined(pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", ""))
    if not len(data):
        return []
    data = _LOWER[data]
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begin, length = edges[::2], edges[1::2] - edges[::2]
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(length) - length
    letters *= _powers(int(length.max(initial=1)))[np.arange(len(letters)) - np.repeat(first, length)]
    words = _mix(np.add.reduceat(letters, first) + length.astype(np.uint64)) if len(first) else np.zeros(0, np.uint64)
    steps = _powers(WORDS)
    many = max(len(words) - WORDS + 1, 0)
    shingles = _mix(sum(words[i : i + many] * steps[i] for i in range(WORDS)))
    bounds = np.searchsorted(begin, offsets).tolist()
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(shingles[a : b - WORDS + 1]))
        elif b > a:
            sets.append(_mix((words[a:b] * steps[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


@lru_cache(maxsize=1)
def _bands() -> np.ndarray:
    """The largest set size of each band; bands widen by a quarter."""
    sizes = [1]
    while sizes[-1] < 2**40:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 5 // 4))
    return np.array(sizes)


def _segment_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys that index a set, and for each how many keys of its band the set may leave out (-1: none).

    A set is indexed in its own band and in those of larger sets that it may
    be similar to, so that a pair meets in the larger one's band.
    """
    bands, size = _bands(), len(hashes)
    own = int(np.searchsorted(bands, size))
    keys, spare = [], []
    for band in range(own, len(bands)):
        if band > own and 100 * size < SIMILAR * (bands[band - 1] + 1):
            break
        # Similar sets of sizes r <= s differ in at most (r + s) * (100 - SIMILAR) / (100 + SIMILAR) shingles.
        differ = int(2 * bands[band] * (100 - SIMILAR) // (100 + SIMILAR))
        whole = bands[band] > SMALL
        extra = (differ + 1) // 4 if whole else -1
        segments = differ + 1 + extra if whole else differ // 2 + 1
        of = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        mixed = hashes * _ODD
        total = np.concatenate([[np.uint64(0)], np.cumsum(mixed, dtype=np.uint64)])
        bounds = np.searchsorted(of, np.arange(segments + 1))
        sums = total[bounds[1:]] - total[bounds[:-1]]
        salt = _mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        key = sums + salt
        if not whole and differ:
            key = np.concatenate([key, sums[of] - mixed + salt[of]])
        keys.append(_mix(key) >> np.uint64(64 - key_counts.KEY_BITS))
        spare.append(np.full(len(key), extra))
    return np.concatenate(keys), np.concatenate(spare)


def _name(hashes: np.ndarray) -> bytes:
    return np.array([len(hashes), hashes.sum(dtype=np.uint64), _mix(hashes).sum(dtype=np.uint64)], np.uint64).tobytes()


def _distinct(table: pa.Table, copies: pa.Table) -> tuple[list[int], list[int], list[np.ndarray], dict[bytes, int]]:
    """Rows, ids and sets of a run's documents but for the given copies, and the smallest id of each set."""
    if not table.num_rows:
        return [], [], [], {}
    # The hash alone may be another document's too; its id then isn't that of a copy.
    copied = pc.and_(*[pc.is_in(table[name], copies[name].combine_chunks()) for name in ("row", "id")])
    left = table.filter(pc.invert(copied))
    ids, sets = left["id"].to_pylist(), shingle_sets(left["text"].combine_chunks())
    first: dict[bytes, int] = {}
    for id_, hashes in zip(ids, sets):
        if len(hashes):
            name = _name(hashes)
            first[name] = min(id_, first.get(name, id_))
    return left["row"].to_pylist(), ids, sets, first


def _send_keys(runs: int):
    def send(key: tuple, table: pa.Table, copies: pa.Table) -> pa.Table:
        _, _, sets, _ = _distinct(table, copies)
        keys, seen = [np.zeros(0, np.uint64)], set()
        for hashes in sets:
            if len(hashes) and (name := _name(hashes)) not in seen:
                seen.add(name)
                keys.append(np.unique(_segment_keys(hashes)[0]))
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return key_counts.send(key[0].as_py(), keys, counts, runs)

    return send


INDEXED = "row long, id long, size long, twin long, hashes binary, keys array<bigint>, typical double"


def _index(key: tuple, table: pa.Table, more: pa.Table) -> pa.Table:
    """One row per document; those that may have a partner carry their set and its shared keys.

    ``typical`` is the higher, the more other documents hold the keys of a set.
    ``more`` holds the levels of the run's keys and, in other rows, its copies.
    """
    copies = more.filter(pc.is_valid(more["row"]))
    found = key_counts.received(more.filter(pc.is_valid(more["levels"])))
    names, ids, sets, twins = _distinct(table, copies)
    every = [_segment_keys(hashes) if len(hashes) and twins[_name(hashes)] == id_ else None for id_, hashes in zip(ids, sets)]
    distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in filter(None, every))]))
    rows = []
    for row, id_, hashes, keyed in zip(names, ids, sets, every):
        twin, shared, typical = None, np.zeros(0, np.uint64), 0.0
        if keyed:
            keys, spare = keyed
            level = found[np.searchsorted(distinct, keys)]
            typical = float(level.mean())
            keep = level > 0
            for extra in np.unique(spare[spare >= 0]) if keep.any() else ():
                own = np.flatnonzero(spare == extra)
                keep[own[np.lexsort([keys[own], level[own]])[len(own) - extra :]]] = False
            shared = np.unique(keys[keep])
        elif len(hashes):
            twin = twins[_name(hashes)]
        rows.append((row, id_, len(hashes), twin, hashes.tobytes() if len(shared) else None, shared.astype(np.int64), typical))
    columns = list(zip(*rows)) if rows else [[]] * 7
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.float64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "id", "size", "twin", "hashes", "keys", "typical"])


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the sets x of a and y of b."""
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("x")), "a")
    return pairs.join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("y")), "b")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets link, by exact intersection."""
    def compare(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= SIMILAR * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return _with_sets(pairs, sets).select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _differences(size: int, centre_size: int, differ: int) -> tuple[int, int]:
    """How many of a set's ``differ`` differences from a centre to index: for any partner, and for one not similar to the centre.

    Similar sets of sizes r and s differ in at most (r + s) / 9 shingles.  So a
    set shares all but a quarter of its size of its differences with a similar
    set, and more than half of them, but for the sizes, if that set is not similar to the centre.
    Of any fixed order of differences, both then hold a shared one this early.
    """
    share = max(1, differ - size // 4)
    share_outer = max(share, (9 * differ + centre_size - size) // 18 + 1)
    return max(differ - share + 1, 0), max(differ - share_outer + 1, 0)


def _from_centre(batches):
    """For sets x of a and y of their centre b, the differences to index; a NULL shingle says that both are similar.

    Shingles that the centre lacks come first, as fewer sets share them.
    """
    for batch in batches:
        rows, shingles, outer, early = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)], [np.zeros(0, bool)]
        similar = []
        for n, (x, y) in enumerate(zip(batch["x"].to_pylist(), batch["y"].to_pylist())):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            differ = np.concatenate([np.setdiff1d(x, y, True), np.setdiff1d(y, x, True)])
            is_outer = 9 * len(differ) > len(x) + len(y)
            most, some = _differences(len(x), len(y), len(differ))
            count = most if is_outer else some
            if not is_outer:
                similar.append(n)
            rows.append(np.full(count, n))
            shingles.append(differ[:count])
            outer.append(np.full(count, is_outer))
            early.append(np.arange(count) < some)
        rows = np.concatenate([*rows, np.array(similar, np.int64)])
        nulls = pa.nulls(len(similar))
        columns = [
            pa.concat_arrays([pa.array(np.concatenate(part)), nulls.cast(kind)])
            for part, kind in (([s.view(np.int64) for s in shingles], pa.int64()), (outer, pa.bool_()), (early, pa.bool_()))
        ]
        taken = batch.select(["a", "b", "root"]).take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([*taken.columns, *columns], ["a", "b", "root", "shingle", "outer", "early"])


def similar_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", run_bytes: int = RUN_BYTES, few: int = FEW) -> DataFrame:
    """(id, n_shingles, component_id) for each document.

    Documents link when they share at least 80 percent of their distinct
    five-word shingles (ASCII letters in lower case); a text of one to four words
    is one shingle.  ``component_id`` is the smallest id that links lead to.  NULL
    texts and texts without words have no shingle and no link.  Rows that
    share an id each give a row, and their links count for the id.  Rows
    without an id come after all others and count as one document.  An empty table
    gives an empty table.  Results do not depend on ``run_bytes`` and ``few``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.coalesce(F.col(id_column), F.lit(_NO_ID)).cast("long").alias("id"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    runs = size // run_bytes + 1
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    docs = docs.select(F.pmod("row", F.lit(runs)).cast("int").alias("run"), "row", "id", "text")

    # Of equal texts one is compared; the others follow it.
    named = cut_lineage(docs.select("run", "row", "id", F.sha2("text", 256).alias("name")))
    first = named.groupBy("name").agg(F.min(F.struct("id", "row")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    copies = named.join(first, "name").where("id > first.id").select("run", "row", "id", F.col("first.row").alias("twin_row"), F.col("first.id").alias("twin"))
    copies = cut_lineage(copies)

    by_run = docs.groupBy("run")
    # New names keep these columns apart from those of ``docs``, which they come from.
    rows = copies.select("run", "row", "id").distinct().select(*[F.col(name).alias(name) for name in ("run", "row", "id")])
    levels = key_counts.levels(by_run.cogroup(rows.groupBy("run")).applyInArrow(_send_keys(runs), key_counts.SENT))
    more = levels.withColumns({name: F.lit(None).cast("long") for name in ("row", "id")}).unionByName(rows, allowMissingColumns=True)
    indexed = cut_lineage(by_run.cogroup(more.groupBy("run")).applyInArrow(_index, INDEXED))

    sets = indexed.where("hashes is not null").groupBy("id").agg(F.max_by("hashes", "size").alias("hashes"))
    members = indexed.where("hashes is not null").select(F.explode("keys").alias("key"), "id", "size", "typical")
    sizes = indexed.groupBy(F.col("row").alias("twin_row"), F.col("id").alias("twin")).agg(F.first("size").alias("size"))
    copies = cut_lineage(copies.join(sizes, ["twin_row", "twin"]).select("id", "size", "twin"))
    follow = indexed.where("twin is not null").select("id", "twin").union(copies.where("size > 0").select("id", "twin"))
    links = follow.toDF("a", "b")
    near = (F.col("size") * 100 >= F.col("other") * SIMILAR) & (F.col("other") * 100 >= F.col("size") * SIMILAR)

    # First each document is compared with the most typical one that it meets.
    best = F.max(F.struct("typical", (-F.col("id")).alias("minus_id"), "size"))
    centres = members.groupBy("key").agg(best.alias("best"), F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    centres = cut_lineage(centres.select("key", (-F.col("best.minus_id")).alias("b"), F.col("best.size").alias("other"), F.col("best.typical").alias("rank")))
    met = members.join(centres, "key").where(near & (F.col("id") != F.col("b")))
    tried = met.groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("rank", -F.col("b"))).alias("b"))
    tried = cut_lineage(tried)
    typical = cut_lineage(_similar(tried, sets))
    links = links.union(typical)

    # What is left are segments whose documents are not all linked yet.
    roots = components(links)
    root = members.join(roots, members["id"] == roots["node"], "left").select("key", "id", "size", F.coalesce("root", "id").alias("root"))
    split = root.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("sets")).where("low < high")
    root = cut_lineage(root.join(split.select("key", "sets"), "key"))
    small = root.where(F.col("sets") <= few)
    others = small.select("key", F.col("id").alias("b"), F.col("size").alias("other"), F.col("root").alias("other_root"))
    direct = small.join(others, "key").where((F.col("id") > F.col("b")) & (F.col("root") != F.col("other_root")) & near)
    direct = direct.select(F.col("id").alias("a"), "b")

    # Centres that are similar to a more typical one give way to it, so that most documents have one or two.
    instead = typical.toDF("b", "instead")
    around = root.where(F.col("sets") > few).join(centres.select("key", "b"), "key").join(instead, "b", "left")
    around = around.select(F.col("id").alias("a"), F.coalesce("instead", "b").alias("b"), "root").distinct()
    differences = _with_sets(around, sets).select("a", "b", "root", "x", "y")
    differences = cut_lineage(differences.mapInArrow(_from_centre, "a long, b long, root long, shingle long, outer boolean, early boolean"))
    links = links.union(differences.where("shingle is null").select("a", "b"))
    early = differences.where("early").select("b", "shingle", F.col("a").alias("other"), F.col("root").alias("other_root"))
    apart = differences.where("outer").join(early, ["b", "shingle"]).where("root <> other_root")
    apart = apart.select(F.greatest("a", "other").alias("a"), F.least("a", "other").alias("b"))

    done = tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rest = direct.union(apart).distinct().join(done, ["a", "b"], "left_anti")
    roots = components(links.union(_similar(rest, sets)))

    every = indexed.select("id", "size").union(copies.select("id", "size"))
    return every.join(roots, every["id"] == roots["node"], "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias(id_column),
        F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("root", "id"), F.lit(_NO_ID)).alias("component_id"),
    )
