"""Document quality by Bradley-Terry ranking of preference pairs.

Each pair holds a document labelled good and one labelled poor. The model says that the good one
wins with probability ``sigmoid(w . (x_good - x_poor))`` and learns ``w`` by the logistic loss on
those feature differences. A quantile of the scores then becomes the cut below which documents
are rejected.

All pairs of all labelled documents count. They are never listed: a pair's weight depends on two
scores only, so Spark adds up the documents by narrow steps of their score, and the slope of the loss
follows from these sums, of which there is a fixed number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fleethealth.llm.fitting import sigmoid
from fleethealth.llm.words import BLANK_SEPARATED, slices, utf8_buffers, word_hashes
from fleethealth.session import scratch_path

_LETTER, _UPPER, _DIGIT, _BLANK, _MARK, _SYMBOL = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[0x80:] = kinds[0x61:0x7B] = _LETTER
    kinds[0x41:0x5B] = _UPPER
    kinds[0x30:0x3A] = _DIGIT
    kinds[[0x20, *range(0x09, 0x0E)]] = _BLANK
    kinds[list(b".,;:?'\"-()")] = _MARK
    return kinds


_KINDS = _byte_kinds()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of capitals, digits, marks and symbols among characters, of words
    that repeat the one before, of distinct words, and the logarithm of the word count. Null and
    empty texts have zeros."""
    data, bounds = utf8_buffers(texts)
    counts = np.zeros((len(texts), 6))
    for first, last in slices(bounds, 1 << 20):
        kinds = _KINDS[data[bounds[first]:bounds[last]]]
        rows = bounds[first:last + 1] - bounds[first]
        for kind in range(6):
            sums = np.zeros(len(kinds) + 1, np.int64)
            np.cumsum(kinds == kind, out=sums[1:])
            counts[first:last, kind] = np.diff(sums[rows])
    words = np.zeros((len(texts), 3))
    for first, hashes, at in word_hashes(texts, BLANK_SEPARATED):
        same = np.zeros(len(hashes) + 1, np.int64)
        if len(hashes):
            np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]], out=same[1:])
        for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if b > a:
                words[first + k] = b - a, same[b] - same[a + 1], len(np.unique(hashes[a:b]))
    size, n = np.maximum(counts.sum(1), 1), np.maximum(words[:, 0], 1)
    letters = np.maximum(counts[:, _LETTER] + counts[:, _UPPER], 1)
    shares = [counts[:, _UPPER] / letters, counts[:, _DIGIT] / size, counts[:, _MARK] / size,
              counts[:, _SYMBOL] / size, words[:, 1] / n, 1 - words[:, 2] / n]
    return np.column_stack([*(np.sqrt(x) for x in shares), np.log1p(words[:, 0])])


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    rows = text_features(texts)
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardised features; ``cut`` is the score at the chosen quantile."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale) @ self.weights


def _strength(z: list[Column], weights: np.ndarray) -> Column:
    return sum((c * F.lit(float(w)) for c, w in zip(z, weights)), F.lit(0.0))


def _pair_step(rows: DataFrame, z: list[Column], weights: np.ndarray, penalty: float) -> np.ndarray:
    """Newton's step for the mean logistic loss over all pairs of a good and a poor document."""
    n = len(z)
    level = F.floor(F.least(F.greatest(_strength(z, weights), F.lit(-32.0)), F.lit(32.0)) * 16)
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    sums = rows.groupBy("good", level.alias("level")).agg(
        F.count(F.lit(1)), *[F.sum(c) for c in z], *[F.sum(z[i] * z[j]) for i, j in upper]).collect()

    def side(good: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = np.array([row[2:] for row in sums if row.good == good], float)
        squares = np.zeros((len(table), n, n))
        for k, (i, j) in enumerate(upper):
            squares[:, i, j] = squares[:, j, i] = table[:, 1 + n + k]
        return table[:, 0], table[:, 1:1 + n], squares

    (n_good, good, good2), (n_poor, poor, poor2) = side(True), side(False)
    lost = sigmoid((poor @ weights / n_poor)[None, :] - (good @ weights / n_good)[:, None])
    bend, pairs = lost * (1 - lost), n_good.sum() * n_poor.sum()
    slope = ((lost.T @ n_good) @ poor - (lost @ n_poor) @ good) / pairs + penalty * weights
    mixed = good.T @ bend @ poor
    curve = (np.tensordot(bend @ n_poor, good2, 1) + np.tensordot(bend.T @ n_good, poor2, 1) - mixed - mixed.T) / pairs
    return np.linalg.solve(curve + penalty * np.eye(n), slope)


def _cut(rows: DataFrame, strength: Column, reject_share: float | None, levels: int = 10_000) -> float:
    """The score below which documents are rejected, from counts of all documents by level of their score."""
    low, high = rows.agg(F.min(strength), F.max(strength)).first()
    edges = np.linspace(low, high, levels + 1)
    level = F.least(F.floor((strength - F.lit(low)) * F.lit(levels / max(high - low, 1e-12))), F.lit(levels - 1))
    counts = np.zeros((2, levels + 1))
    for row in rows.groupBy("good", level.alias("level")).count().collect():
        counts[int(row.good), row.level + 1] = row["count"]
    below = counts.cumsum(1)
    if reject_share is not None:
        return float(np.interp(reject_share, below.sum(0) / below[:, -1].sum(), edges))
    poor, good = below / below[:, -1:]
    return float(edges[np.isclose(poor - good, (poor - good).max())].mean())


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", reject_share: float | None = None,
                penalty: float = 1e-3, steps: int = 12) -> QualityModel:
    """Learn from all labelled documents (1 good, 0 poor).

    ``reject_share`` is the quantile of the scores that becomes the cut; left out, it is the one that tells
    the labels apart best. A document labelled twice keeps its higher label. Without labels of both kinds
    every document gets the same score, above the cut.
    """
    width = text_features(pa.array([""])).shape[1]
    marks = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max(label) > 0).alias("good")))
    path = scratch_path(docs.sparkSession, "quality-features")
    # Features are short, so it is they and not the texts that meet the labels.
    (docs.select("doc_id", _features("text").alias("x")).join(marks, "doc_id")
     .select("good", *[F.col("x")[i].alias(f"x{i}") for i in range(width)]).write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)
    columns = [F.col(f"x{i}") for i in range(width)]
    n, n_good, *moments = rows.agg(F.count(F.lit(1)), F.count_if("good"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if n_good in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    centre, scale = np.array(moments[:width]), np.array(moments[width:]) + 1e-6
    z = [(c - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(columns, centre, scale)]
    weights = np.zeros(width)
    for _ in range(steps):
        step = _pair_step(rows, z, weights, penalty)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(centre, scale, weights, _cut(rows, _strength(z, weights), reject_share))


def score_quality(docs: DataFrame, model: QualityModel, accept: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``accept`` on).

    The model's cut is mapped to a score of ``accept``. Columns of these names are replaced. Null
    texts count as empty ones, which are scored like any other text.
    """
    shift = np.log(accept / (1 - accept)) - model.cut

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.strength(text_features(texts)) + shift))

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))
