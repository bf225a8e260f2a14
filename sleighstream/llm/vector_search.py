"""Exact top-k search by inner product, by selection on score histograms.

All queries meet all candidates in blocks, which are multiplied as matrices.
No score is kept: each pass counts, for every query, how many scores fall
into each bin of a range known to hold its k-th best one, and the next pass
looks into the bin that was hit.  Once the k-th value is known exactly, a last
pass returns the better scores and as many ties as are needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sleighstream.session import cut_lineage

#: Vectors in a block of queries or candidates, about.
BLOCK = 4096
BINS = 128


def quantised(vector, scale: int = 64):
    """floor(scale * x) for each component; NULL where the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _packed(rows: DataFrame, blocks: int, dimensions: int, block: str, extra: list[str]) -> DataFrame:
    """Rows of (id, vector, *extra) as one row per block, with ids, a matrix and the extras as bytes."""
    def pack(table: pa.Table) -> pa.Table:
        vectors = table["vector"].to_pylist()
        matrix = np.zeros((len(vectors), dimensions), np.int64)
        for i, v in enumerate(vectors):
            matrix[i, : len(v)] = v
        out = {block: table[block][:1], f"{block}_matrix": pa.array([matrix.tobytes()], pa.binary())}
        for name in ["id", *extra]:
            out[f"{block}_{name}"] = pa.array([table[name].to_numpy().astype(np.int64).tobytes()], pa.binary())
        return pa.table(out)

    kinds = ", ".join(f"{block}_{name} binary" for name in ["matrix", "id", *extra])
    keyed = rows.withColumn(block, F.pmod(F.xxhash64("id", F.lit(block)), F.lit(blocks)).cast("int"))
    return keyed.groupBy(block).applyInArrow(pack, f"{block} int, {kinds}")


def _scores(row: dict, dimensions: int, bound: int):
    """(queries' places, their scores against all candidates of a block, own rows marked) in slices."""
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    queries = np.frombuffer(row["q_matrix"], np.int64).reshape(-1, dimensions).astype(kind)
    candidates = np.frombuffer(row["c_matrix"], np.int64).reshape(-1, dimensions).astype(kind)
    query_ids, ids = np.frombuffer(row["q_id"], np.int64), np.frombuffer(row["c_id"], np.int64)
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        yield part, (queries[part] @ candidates.T).astype(np.int64), query_ids[part, None] == ids[None, :]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): the k candidates of largest inner product for every query.

    ``vectors`` and ``queries`` hold (id: long, vector: array<long>).  Ties go
    to the smaller id, and ranks start at 1.  A query never finds rows of its own
    id.  Rows without an id or vector take no part; shorter vectors read as
    padded with zeros.  Repeated candidate rows each take a rank; of repeated
    queries one counts.  With fewer than k candidates all are returned.
    """
    vectors = vectors.select("id", "vector").dropna()
    queries = queries.select("id", "vector").dropna().groupBy("id").agg(F.min("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = vectors.unionByName(queries).agg(F.max(F.size("vector")).alias("dimensions"), F.max(square).alias("square"), F.count(F.lit(1)).alias("n")).first()
    dimensions, bound = max(size["dimensions"] or 0, 1), int(size["square"] or 0) + 1
    candidate_blocks = -(-size["n"] // BLOCK) or 1
    query_blocks = -(-queries.count() // BLOCK) or 1

    # Written once, before each block is handed to all blocks of queries.
    candidates = cut_lineage(_packed(vectors, candidate_blocks, dimensions, "c", []))
    candidates = candidates.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    state = queries.withColumns({"low": F.lit(-bound).cast("long"), "need": F.lit(k).cast("long")})

    def meet(state: DataFrame) -> DataFrame:
        blocks = _packed(state, query_blocks, dimensions, "q", ["low", "need"])
        blocks = blocks.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))))
        return blocks.join(candidates, ["q", "c"])

    while width:
        state = cut_lineage(_refined(state, meet(state), dimensions, bound, width))
        width //= BINS

    def best(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            low, need = np.frombuffer(row["q_low"], np.int64), np.frombuffer(row["q_need"], np.int64)
            query_ids, ids = np.frombuffer(row["q_id"], np.int64), np.frombuffer(row["c_id"], np.int64)
            order = np.argsort(ids, kind="stable")
            for part, scores, own in _scores(row, dimensions, bound):
                scores, own = scores[:, order], own[:, order]
                ties = (scores == low[part, None]) & ~own
                ties &= np.cumsum(ties, axis=1) <= need[part, None]
                q, c = np.nonzero((scores > low[part, None]) & ~own | ties)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[part][q], "id": ids[order][c], "score": scores[q, c]})

    found = meet(state).mapInArrow(best, "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _refined(state: DataFrame, pairs: DataFrame, dimensions: int, bound: int, width: int) -> DataFrame:
    """The state with ``low`` moved to the bin of ``width`` that holds the last score needed.

    ``need`` becomes the number of scores still wanted from that bin.
    """
    def histograms(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            low, need = np.frombuffer(row["q_low"], np.int64), np.frombuffer(row["q_need"], np.int64)
            query_ids = np.frombuffer(row["q_id"], np.int64)
            for part, scores, own in _scores(row, dimensions, bound):
                bins = (scores - low[part, None]) // width
                q, c = np.nonzero((bins >= 0) & (bins < BINS) & ~own)
                counts = np.bincount(q * BINS + bins[q, c], minlength=len(scores) * BINS).reshape(-1, BINS)
                above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                # Bins below this block's own k-th best can't hold the k-th best of all.
                q, b = np.nonzero((counts > 0) & (above < need[part, None]))
                yield pa.RecordBatch.from_pydict({"id": query_ids[part][q], "bin": b, "n": counts[q, b]})

    bins = pairs.mapInArrow(histograms, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
    falling = W.partitionBy("id").orderBy(F.desc("bin"))
    above = bins.withColumn("above", F.sum("n").over(falling) - F.col("n")).join(state.select("id", "need"), "id")
    hit = above.where("above < need").groupBy("id").agg(F.min(F.struct("bin", "above", "n", "need")).alias("hit"))
    step = hit.select("id", (F.col("hit.bin") * width).alias("step"), F.least(F.col("hit.need") - F.col("hit.above"), "hit.n").alias("left"))
    return state.join(step, "id").select("id", "vector", (F.col("low") + F.col("step")).alias("low"), F.col("left").alias("need"))
