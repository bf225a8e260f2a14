"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The singular vectors of the centred table of vectors are the directions of its largest
deviations.  They are found without a covariance matrix: products Xv with the rows and
products X'u back to the dimensions alternate, each new vector is made orthogonal
to all earlier ones, and the coefficients form a small bidiagonal matrix, whose singular
value decomposition gives components and deviations.

Every left vector u is a combination of the rows' dimensions, u = Xw, so only w is kept, and
tasks work its entries out again instead of storing a column as long as the table.  One pass
over the rows then gives Xv, its products with all earlier left vectors, and X' of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sleighstream.session import cut_lineage

#: Components in a part of the table that one task works through, 16 MB of them.
PART = 1 << 21

#: Deviations below this part of the largest one are rounding errors, not directions.
SMALLEST = 1e-9


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors as rows of integers, padded with zeros."""
    ends = np.cumsum(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    lengths = np.diff(ends, prepend=0)
    row = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row, np.arange(len(row)) - np.repeat(ends - lengths, lengths)] = vectors.flatten().to_numpy()
    return matrix


@dataclass
class Whitening:
    """Vectors fitted on, their sums by dimension, unit components as columns, and their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        return _centred(matrix, self.n, self.sums)

    def whitened(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ (self.components / np.sqrt(self.variances))


def _centred(matrix: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Rows minus the mean; whole parts are subtracted as integers, so that large means cost no digits."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return (matrix - whole) - rest


def _summed(rows: DataFrame, dimensions: int, part) -> np.ndarray:
    """The sum over all rows of the vectors that ``part`` returns for matrices of rows."""
    def partial(batches):
        total = None
        for batch in batches:
            for at in range(0, len(batch), 1024):
                values = part(_matrix(batch["vector"][at : at + 1024], dimensions))
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = rows.mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect(), key=lambda r: r["place"])])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The vector without its parts along the basis' columns; done twice, which is enough for all digits."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(product, dimensions: int, steps: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (as columns) and the upper bidiagonal matrix B with XV = UB and U'U = 1.

    ``product(v, W)`` returns, for p = Xv, the numbers p'p, (XW)'p and X'p.  When a
    direction is exhausted, as with equal deviations, the next one starts at random.
    """
    random = np.random.default_rng(seed)
    v = random.standard_normal(dimensions)
    right, left, back = np.zeros((dimensions, 0)), np.zeros((dimensions, 0)), np.zeros((dimensions, 0))
    matrix, beta, scale = np.zeros((steps, steps)), 0.0, 0.0
    for k in range(steps):
        v = _orthogonal(v, right)
        v = _orthogonal(v / np.linalg.norm(v), right)
        v /= np.linalg.norm(v)
        right = np.column_stack([right, v])
        # The left vector is Xv less its parts along earlier ones, of which only the last should matter.
        w = v - (beta * left[:, -1] if k else 0)
        for _ in range(2):
            square, along, toward = product(w, left)
            w, toward = w - left @ along, toward - back @ along
            alpha = np.sqrt(max(square - along @ along, 0.0))
            if along @ along <= 1e-20 * square:
                break
        scale = max(scale, alpha)
        if k:
            matrix[k - 1, k] = beta
        if alpha <= 1e-13 * scale or alpha == 0:
            # Nothing deviates along v: its left vector is zero, and so is its column.
            left, back = np.column_stack([left, np.zeros(dimensions)]), np.column_stack([back, np.zeros(dimensions)])
            v, beta = random.standard_normal(dimensions), 0.0
            continue
        matrix[k, k] = alpha
        left, back = np.column_stack([left, w / alpha]), np.column_stack([back, toward / alpha])
        v = _orthogonal(toward / alpha, right)
        beta = np.linalg.norm(v)
        if beta <= 1e-13 * scale:
            v, beta = random.standard_normal(dimensions), 0.0
    return right, matrix


def fit(vectors: DataFrame, components: int = 4, steps: int | None = None) -> Whitening:
    """Components of largest variance of ``vector`` (array<long>), each distinct vector counted once.

    Shorter vectors read as padded with zeros.  Without deviations there are fewer components,
    or none.  The driver gets sums by dimension only.  ``steps`` is the number of passes over
    the vectors; the default, one for each dimension, is always exact.  Fewer do for wide
    vectors whose largest deviations are well apart.
    """
    rows = vectors.select("vector").dropna()
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dimensions")).first()
    dimensions = size["dimensions"] or 0
    # Every pass runs a task for each part of the table, so small tables have few.
    rows = cut_lineage(rows.distinct().coalesce(max(size["n"] * dimensions // PART, 1)))
    n = rows.count()
    if not dimensions:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = rows.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
    found = {r["place"]: int(r["x"]) for r in sums.collect()}
    sums = [found.get(i, 0) for i in range(dimensions)]
    total = float(_summed(rows, dimensions, lambda m: np.array([(_centred(m, n, sums) ** 2).sum()]))[0])
    if not total:
        return Whitening(n, sums, np.zeros((dimensions, 0)), np.zeros(0), 0.0)

    def product(v: np.ndarray, earlier: np.ndarray):
        def part(matrix: np.ndarray) -> np.ndarray:
            centred = _centred(matrix, n, sums)
            p = centred @ v
            return np.concatenate([[p @ p], (centred @ earlier).T @ p, centred.T @ p])

        found = _summed(rows, dimensions, part)
        return found[0], found[1 : 1 + earlier.shape[1]], found[1 + earlier.shape[1] :]

    right, matrix = bidiagonalise(product, dimensions, min(steps or dimensions, dimensions))
    _, deviations, turned = np.linalg.svd(matrix)
    kept = [i for i in range(min(components, len(deviations))) if deviations[i] > SMALLEST * deviations[0]]
    model = Whitening(n, sums, right @ turned[kept].T, deviations[kept] ** 2 / n, total / n)

    def moments(matrix: np.ndarray) -> np.ndarray:
        white = model.whitened(matrix)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = _summed(rows, dimensions, moments) / n
    mean, square = found[: len(kept)], found[len(kept) :].reshape(len(kept), -1)
    model.identity_error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(kept))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, id_column: str) -> DataFrame:
    """One row per vector and component: its id, ``component`` (from 1), ``deviation`` and ``whitened``.

    ``deviation`` is the exact sum over the dimensions of (n * x - sum)^2, or NULL if that
    passes 64 bits.  Rows whose ``vector`` is NULL give none; repeated rows each do.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # a few numbers for each dimension

    def apply(vectors: pa.Array) -> pa.Array:
        model = shared.value
        dimensions, count = len(model.sums), len(model.variances)
        out = []
        for at in range(0, len(vectors), 1024):
            matrix = _matrix(vectors[at : at + 1024], dimensions)
            widest = model.n * int(np.abs(matrix.astype(float)).max(initial=0) + 1) + max(map(abs, model.sums), default=0)
            exact = np.int64 if dimensions * widest**2 < 2**62 else object
            apart = matrix.astype(exact) * model.n - np.array(model.sums, exact)
            deviations = [d if d < 2**63 else None for d in (apart * apart).sum(1).tolist()]
            out += [
                [{"component": i + 1, "deviation": d, "whitened": x} for i, x in enumerate(row)]
                for d, row in zip(deviations, model.whitened(matrix).tolist())
            ] if count else [[]] * len(matrix)
        return pa.array(out, pa.list_(pa.struct([("component", pa.int32()), ("deviation", pa.int64()), ("whitened", pa.float64())])))

    kind = "array<struct<component: int, deviation: bigint, whitened: double>>"
    present = vectors.where(F.col("vector").isNotNull())
    return present.select(id_column, F.inline(F.arrow_udf(apply, kind)("vector")))
