"""Text quality from positive and unlabelled examples.

A linear model over the look of a text (punctuation, capitals, repetition) is
fitted by minimising the non-negative unbiased risk: trusted good texts are the
positives, and any text is unlabelled.  No text has to be labelled as bad.  The
class prior, the share of good texts among all, is estimated from the same two samples: among
the texts with the highest scores nearly all are good, so there the unlabelled texts
are as many as the positives times the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sleighstream.llm.text_bytes import joined, sums

SHAPES = 512
SHAPE_BYTES = 3
#: Texts that a model is fitted on, about: so many positives and so many unlabelled.
TRAINING_TEXTS = 8_000

# A byte's shape: letters by case, digits, and every other ASCII character as itself.
_SHAPE = np.array([97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b for b in range(256)], np.uint8)
_MIX = np.uint32(0x9E3779B1)


def _shapes(data: np.ndarray) -> np.ndarray:
    """The hashed shape n-gram that begins at each byte."""
    shape = np.concatenate([_SHAPE[data], np.full(SHAPE_BYTES, 10, np.uint8)]).astype(np.uint32)
    grams = shape[: len(data)].copy()
    for i in range(1, SHAPE_BYTES):
        grams = (grams << np.uint32(7)) + shape[i : i + len(data)]
    return (grams * _MIX) >> np.uint32(32 - SHAPES.bit_length() + 1)


def _repetition(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: the shares of words equal to the one before, and to the one two before."""
    ends = np.concatenate([[-1], np.flatnonzero(data <= 32)])
    out = np.zeros((2, len(offsets) - 1))
    mixed = data * np.uint64(0x9E3779B97F4A7C15) ^ (data.astype(np.uint64) << np.uint64(40))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed, dtype=np.uint64)])
    words = (total[ends[1:]] - total[ends[:-1] + 1]) * np.uint64(31) + np.diff(ends).astype(np.uint64)
    of = np.searchsorted(offsets, ends[1:], side="right") - 1
    count = np.maximum(np.bincount(of, minlength=len(offsets) - 1), 1)
    for i in (1, 2):
        same = of[i:][(words[i:] == words[:-i]) & (of[i:] == of[:-i])]
        out[i - 1] = np.bincount(same, minlength=len(offsets) - 1) / count
    return out


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of shape n-gram shares, then repetition."""
    # Line ends behind each text keep it apart from the next one.
    data, offsets = joined(pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n" * (SHAPE_BYTES - 1), ""))
    size = np.diff(offsets)
    of = np.repeat(np.arange(len(texts)), size)
    shapes = _shapes(data)
    for i in range(1, SHAPE_BYTES):
        shapes[offsets[1:] - i] = 0
    counts = np.bincount(of * SHAPES + shapes, minlength=len(texts) * SHAPES).reshape(len(texts), SHAPES)
    return np.hstack([np.sqrt(counts / size[:, None]), np.sqrt(_repetition(data, offsets)).T]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float
    scale: tuple[float, float] = (1.0, 0.0)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for i in range(0, len(texts), 1000):
            out[i : i + 1000] = self.margin(features(texts[i : i + 1000]))
        return _sigmoid(out * self.scale[0] + self.scale[1])


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.03, decay: float = 1e-3) -> QualityModel:
    """Weights that minimise the non-negative unbiased risk under the sigmoid loss.

    The risk is prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)]).
    Where the second part, the estimated risk on bad texts, falls below zero,
    a step goes against its gradient, which undoes overfitting.
    """
    x = np.vstack([positive, unlabelled])
    mean, spread = x.mean(0), x.std(0) + 0.02
    p, u = (positive - mean) / spread, (unlabelled - mean) / spread
    w, m, v = np.zeros(x.shape[1] + 1, np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        gp, gu = _sigmoid(p @ w[:-1] + w[-1]), _sigmoid(u @ w[:-1] + w[-1])  # loss(-); loss(+) is 1 - loss(-)
        dp, du = (gp * (1 - gp) / len(p)).astype(np.float32), (gu * (1 - gu) / len(u)).astype(np.float32)
        negative = gu.mean() - prior * gp.mean()
        if negative >= 0:
            dp *= -2 * prior
        else:
            dp, du = prior * dp, -du
        g = np.append(dp @ p + du @ u, dp.sum() + du.sum()) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = w[:-1] / spread
    return QualityModel(weights, w[-1] - float(mean @ weights), prior)


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from the margins of texts that the model hasn't seen.

    Above any margin that share is at most the ratio of unlabelled to positive texts there.
    The smallest ratio counts, with an allowance for chance where few texts are left.
    """
    at = np.unique(np.quantile(positive, np.linspace(0, 0.95, 200)))
    above = [1 - np.searchsorted(np.sort(margins), at) / len(margins) for margins in (unlabelled, positive)]
    chance = sum(np.sqrt(np.log(40) / 2 / len(margins)) for margins in (unlabelled, positive))
    best = np.argmin((above[0] + chance) / above[1])
    return float(np.clip(above[0][best] / above[1][best], 0.001, 0.999))


def calibrate(model: QualityModel, positive: np.ndarray, unlabelled: np.ndarray) -> None:
    """Sets the score's scale so that it reads as the chance of being good.

    Under the logistic loss the unbiased risk is convex in scale and shift, and its minimum is found by
    Newton's method.
    """
    p, u = (np.column_stack([model.margin(x), np.ones(len(x))]) for x in (positive, unlabelled))
    scale = np.array([1 / max(float(u[:, 0].std()), 1e-3), 0.0])
    wanted, ridge = model.prior * p.mean(0), np.array([1e-3, 1e-4])
    for _ in range(50):
        s = _sigmoid(u @ scale)
        hessian = (u * (s * (1 - s) + 1e-9)[:, None]).T @ u / len(u) + np.diag(ridge)
        scale = scale - np.clip(np.linalg.solve(hessian, (u * s[:, None]).mean(0) - wanted + ridge * scale), -2, 2)
    model.scale = (max(float(scale[0]), 1e-3), float(scale[1]))


def fit_samples(positive: np.ndarray, unlabelled: np.ndarray, rounds: int = 4) -> QualityModel:
    """A model from the features of good and of any texts.

    Prior and weights are found in turns: one half of the texts fits a model under the prior
    known so far, and the other half corrects the prior.
    """
    prior = 0.5
    if min(len(positive), len(unlabelled)) > 1:
        for _ in range(rounds):
            half = minimise_risk(positive[::2], unlabelled[::2], prior)
            prior = estimated_prior(half.margin(positive[1::2]), half.margin(unlabelled[1::2]))
    model = minimise_risk(positive, unlabelled, prior)
    calibrate(model, positive, unlabelled)
    return model


def hashed(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the hash that ``fit`` picks texts by; add it before joining labels, so that few texts move."""
    return docs.withColumn("text_hash", F.xxhash64(F.coalesce(text_column, F.lit(""))))


def fit(good: DataFrame, unlabelled: DataFrame, texts: int = TRAINING_TEXTS) -> QualityModel:
    """A model from trusted good texts and unlabelled ones, both with the columns ``text`` and ``text_hash``.

    NULL counts as empty.  About ``texts`` different texts of either, picked by their hash, are turned
    into features by the executors and fitted on the driver.  Without any good or unlabelled text
    nothing is learned, and every text has the score 0.5.
    """
    def sample(rows: DataFrame) -> np.ndarray:
        different = rows.agg(F.approx_count_distinct("text_hash")).first()[0]
        share = min(1.0, texts / max(different, 1))
        picked = rows.where(F.pmod(F.xxhash64("text_hash"), F.lit(1_000_000)) < 1_000_000 * share)
        look = F.arrow_udf(lambda t: pa.array([f.tobytes() for f in features(t)], pa.binary()), "binary")("text")
        picked = picked.select("text_hash", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["text_hash"])
        found = picked.select("text_hash", look.alias("look")).collect()
        found = [np.frombuffer(r["look"], np.float32) for r in sorted(found, key=lambda r: r["text_hash"])]
        return np.array(found).reshape(-1, SHAPES + 2)

    positive, any_text = sample(good), sample(unlabelled)
    if not len(positive) or not len(any_text):
        return QualityModel(np.zeros(SHAPES + 2), 0.0, 0.5)
    return fit_samples(positive, any_text)


def score(docs: DataFrame, model: QualityModel, text: Column) -> Column:
    """The chance, 0 to 1, that each whole text is good; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(shared.value.score(texts)), "double")(text)
