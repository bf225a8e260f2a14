"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A document's fingerprint has 64 bits, and two documents are near copies when their
fingerprints differ in a few.  By the triangle inequality, the Hamming distances of two such
fingerprints to any reference fingerprint, a pivot, differ by no more than that
either.  The same holds within a segment of the bits, and of several disjoint segments at
least one has no difference at all.  So

1. distances to pivots are tabulated for every fingerprint and segment;
2. fingerprints with the same distances in enough segments meet in one group.  Those in groups
   too large for one task meet again by more and shorter segments, of which more must agree;
3. within a group, pairs whose distances to any pivot are too far apart are discarded, and the
   rest are verified on all bits.

Only distinct fingerprints meet, and each group passes on as many links as hold its
components together, not all of its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sleighstream.llm.components import components, join_classes
from sleighstream.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Bits in which the fingerprints of near copies may differ.
DISTANCE = 3
#: Fingerprints that are compared with each other in one group, at most.
GROUP = 4096
#: Shingles hashed at a time, so that long texts take bounded memory.
SLICE = 1 << 16

#: Reference fingerprints: hashes under a seed for which their distances within any four bits tell all patterns apart.
PIVOTS = [xxhash.xxh64_intdigest(bytes([i]), 3) for i in range(8)]

#: Lower-cases A-Z and reads all ASCII white space as spaces.
_PLAIN = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """The bits that are set in over half of the hashes of a text's shingles; 0 without words.

    Shingles are runs of three words, repeats included; a text of fewer words is one shingle.
    """
    data = (text or "").encode().translate(_PLAIN).strip(b" ")
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    begins, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    begins, ends = begins[: max(len(begins) - SHINGLE_WORDS + 1, 1)], ends[SHINGLE_WORDS - 1 :] if len(ends) >= SHINGLE_WORDS else ends[-1:]
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(begins), SLICE):
        spans = zip(begins[at : at + SLICE].tolist(), ends[at : at + SLICE].tolist())
        hashes = np.array([digest(data[a:b], HASH_SEED) for a, b in spans], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(begins), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column) -> Column:
    """The fingerprint of each whole text as a long, whose sign is the highest bit."""
    def one_by_one(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(one_by_one, "long")(text)


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >> 63 else bits


def pivot_distances(value: Column, begin: int, end: int) -> Column:
    """The Hamming distances to all pivots within the bits from ``begin`` to ``end``, seven bits each in one long."""
    mask = F.lit(_signed((1 << end) - (1 << begin))).cast("long")
    distances = F.lit(0).cast("long")
    for pivot in PIVOTS:
        distance = F.bit_count(value.bitwiseXOR(F.lit(_signed(pivot)).cast("long")).bitwiseAND(mask))
        distances = F.shiftleft(distances, 7).bitwiseOR(distance.cast("long"))
    return distances


def group_keys(value: Column, parts: int, distance: int) -> Column:
    """One key for each choice of all but ``distance`` of ``parts`` segments, from their pivot distances.

    Fingerprints within that distance have at least one key in common.
    """
    cuts = [64 * i // parts for i in range(parts + 1)]
    table = F.array(*[pivot_distances(value, a, b) for a, b in zip(cuts, cuts[1:])])
    chosen = list(combinations(range(parts), parts - distance))

    def keys(table: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(n), *[table[i] for i in choice]) for n, choice in enumerate(chosen)])

    return F.transform(F.array(table), keys)[0]


def _near(values: np.ndarray, distance: int) -> np.ndarray:
    """Which fingerprints are near each other, as a matrix."""
    table = np.stack([np.bitwise_count(values ^ np.uint64(p)) for p in PIVOTS]).astype(np.int8)
    near = np.zeros((len(values), len(values)), bool)
    for at in range(0, len(values), 256):
        rows = table[:, at : at + 256]
        a, b = np.nonzero(np.abs(rows[0][:, None] - table[0]) <= distance)
        for own, other in zip(rows[1:], table[1:]):
            left = np.abs(own[a] - other[b]) <= distance
            a, b = a[left], b[left]
        left = np.bitwise_count(values[at + a] ^ values[b]) <= distance
        near[at + a[left], b[left]] = True
    return near


def _group_links(group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from every fingerprint to the smallest one of its component within the group."""
    values = np.unique(group).view(np.uint64)
    near, roots = _near(values, distance), np.arange(len(values))
    while True:
        least = np.where(near, roots, len(values)).min(1)
        if (least == roots).all():
            break
        roots = least
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked].view(np.int64), values[roots[linked]].view(np.int64)


def links(values: DataFrame, distance: int = DISTANCE, group: int = GROUP) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` (1 to 5) bits of each other.

    ``values`` has a column ``value`` of distinct longs.  The links are fewer than the pairs, but
    every pair within the distance is connected, directly or through others that are.
    The last and shortest segments leave so few bits open that no group can be large.
    """
    def within(batches):
        for batch in batches:
            for values in batch["values"]:
                a, b = _group_links(values.values.to_numpy(), distance)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    found = []
    for parts in [distance + 1, 2 * distance, 3 * distance, 16]:
        keyed = cut_lineage(values.select("value", F.explode(group_keys(F.col("value"), parts, distance)).alias("key")))
        large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > (group if parts < 16 else 2**62))
        large = cut_lineage(large.select("key"))
        done = large.isEmpty()
        small = keyed if done else keyed.join(large, "key", "left_anti")
        groups = small.groupBy("key").agg(F.collect_list("value").alias("values")).where(F.size("values") > 1).select("values")
        found.append(cut_lineage(groups.mapInArrow(within, "a long, b long").distinct()))
        if done:
            break
        values = keyed.join(large, "key", "left_semi").select("value").distinct()
    all_links = found[0]
    for more in found[1:]:
        all_links = all_links.union(more)
    return all_links


def similar_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", distance: int = DISTANCE) -> DataFrame:
    """Every document's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; a
    component's id is the smallest document id in it.  NULL and empty texts and those of white
    space only have fingerprint 0 and are linked like any other.  Repeated rows each
    give a row.  Rows without an id belong to a component but never name it, so
    one made of such rows only has the id NULL.
    """
    rows = docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column)).alias("value"))
    rows = cut_lineage(rows)
    values = cut_lineage(rows.groupBy("value").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")))
    roots = components(links(values.select("value"), distance)).select(F.col("node").alias("value"), "root")
    values = cut_lineage(values.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value")))
    named = cut_lineage(values.groupBy("root").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("n")))
    classes = cut_lineage(join_classes(values.select("value", "root", F.col("n").alias("rows")), named, "root"))
    joined = join_classes(rows, classes.select("value", "component_id", F.col("rows").alias("n")), "value")
    digits = F.lower(F.lpad(F.hex("value"), 16, "0"))
    return joined.select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id")
