"""Packing of tokenised documents into sequences of fixed capacity.

Documents longer than the capacity are cut into full pieces and a rest.  How
many pieces there are of each length says all that a packing needs, so the
plan is made on that table of counts, whose size depends on the capacity and
not on the data:

1. Pieces above a third of the capacity go at most two to a sequence.  They are
   matched greedily: the longest unmatched piece takes the longest one that
   still fits beside it.
2. Shorter pieces, longest first, go where they leave the smallest gap, and
   open new sequences when no gap is left for them.

Whole blocks of equal sequences are planned at once.  Pieces then look up
their place by their length and their rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sleighstream.llm import block_bpe, bpe
from sleighstream.session import cut_lineage

CAPACITY = 2048
#: Ranks within a length are counted in so many independent groups.
RANK_GROUPS = 256

PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


def token_pieces(spark: SparkSession, text: Column, path: str, capacity: int = CAPACITY, end_id: int = 0) -> Column:
    """The pieces of each text's ids, ``end_id`` appended: number, start, length and checksum.

    Only texts of more than ``capacity`` ids are cut, into pieces of that
    length and a rest.  NULL counts as empty and has one piece, the end id.
    """
    content = bpe.ship(spark, path)
    end, step = np.int32(end_id).tobytes(), 4 * capacity

    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for block in block_bpe.encoder(content.value).encode_blocks(texts):
            values, bounds = block.values.to_numpy(), block.offsets.to_pylist()
            for first, last in zip(bounds, bounds[1:]):
                ids = values[first:last].tobytes() + end
                rows.append([
                    {"piece": n, "start": at // 4, "length": min(step, len(ids) - at) // 4, "ids_crc32": zlib.crc32(ids[at : at + step])}
                    for n, at in enumerate(range(0, len(ids), step))
                ])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return F.arrow_udf(cut, PIECES)(text)


class _Gaps:
    """Blocks of equal sequences by the room that is left in them."""

    def __init__(self):
        self.blocks = defaultdict(list)  # gap: [(first sequence, sequences)]
        self.sizes = []

    def add(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if not self.blocks[gap]:
                insort(self.sizes, gap)
            self.blocks[gap].append((first, count))

    def take(self, gap: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences with that gap, from one block."""
        first, count = self.blocks[gap].pop()
        if count > most:
            self.blocks[gap].append((first + most, count - most))
        elif not self.blocks[gap]:
            self.sizes.pop(bisect_left(self.sizes, gap))
        return first, min(count, most)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    Returns (length, rank, sequence, offset): the pieces of that length from
    that rank on stand at this offset of consecutive sequences from this one on.
    """
    left = {length: n for length, n in counts.items() if n}
    placed, rank, gaps, sequences = [], defaultdict(int), _Gaps(), 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        placed.append((length, rank[length], sequence, offset))
        rank[length] += count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        long = large[-1]
        at = bisect_left(large, capacity - long + 1) - 1  # the longest that fits beside it
        if at < 0:
            partner, count = 0, left[long]
        elif large[at] == long:
            partner, count = long, left[long] // 2
            if not count:  # a single one is left; it takes the next shorter length
                partner, count = (large[at - 1], 1) if at else (0, 1)
        else:
            partner, count = large[at], min(left[long], left[large[at]])
        put(long, count, sequences, 0)
        left[long] -= count
        if partner:
            put(partner, count, sequences, long)
            left[partner] -= count
        gaps.add(capacity - long - partner, sequences, count)
        sequences += count
        large = [length for length in large if left[length]]

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(gaps.sizes, length)
            if at < len(gaps.sizes):
                gap = gaps.sizes[at]
                first, count = gaps.take(gap, left[length])
            else:
                each = capacity // length
                gap, count = capacity, -(-left[length] // each)
                first, sequences = sequences, sequences + count
                if each > 1 and left[length] > count:  # open just as many as this length fills
                    full = left[length] // each
                    for i in range(each):
                        put(length, full, first, i * length)
                    gaps.add(capacity - each * length, first, full)
                    left[length] -= full * each
                    first, count = first + full, count - full
                    for i in range(left[length]):
                        put(length, 1, first, i * length)
                    gaps.add(capacity - left[length] * length, first, count)
                    left[length] = 0
                    continue
            put(length, count, first, capacity - gap)
            left[length] -= count
            gaps.add(gap - length, first, count)
    return pd.DataFrame(placed, columns=["length", "rank", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset`` added; ``length`` is 1 to ``capacity``.

    ``pieces`` is read more than once and must give the same rows each time,
    as a checkpointed or written table does.  Equal rows get places of their
    own.  No piece gives no sequence.
    """
    spark = pieces.sparkSession
    by_length = W.partitionBy("length", "_group")
    columns = pieces.columns
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(RANK_GROUPS)).cast("int"))
    groups = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy("length").orderBy("_group").rowsBetween(W.unboundedPreceding, -1)
    groups = groups.select("length", "_group", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))

    totals = groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # a row for each length
    places = plan({row["length"]: row["n"] for row in totals}, capacity).sort_values(["length", "rank"])
    shared = spark.sparkContext.broadcast(places.to_numpy().T.copy())

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks, sequences, offsets = shared.value
        key = lengths << 44 | ranks
        wanted = length.to_numpy(zero_copy_only=False)
        rank = rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(key, wanted << 44 | rank, side="right") - 1
        sequence = sequences[at] + rank - ranks[at]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offsets[at])], ["sequence_id", "offset"])

    ranked = pieces.withColumn("_rank", F.row_number().over(by_length.orderBy(*columns)) - 1)
    ranked = ranked.join(groups.drop("_n"), ["length", "_group"])
    found = F.arrow_udf(place, "struct<sequence_id: bigint, offset: bigint>")("length", F.col("_rank") + F.col("_before"))
    return ranked.withColumn("_place", found).select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece of each document: its id, piece, start, length, checksum, sequence_id and offset.

    Every row of ``docs`` is packed, repeated ones and those without an id or
    text too.  Sequences hold at most ``capacity`` tokens, without gaps from 0.
    """
    spark = docs.sparkSession
    cut = docs.select(F.col(id_column), token_pieces(spark, F.col(text_column), tokenizer, capacity).alias("pieces"))
    return pack(cut_lineage(cut.select(id_column, F.inline("pieces"))), capacity)
