"""Quality classifier trained without hand labels.

1. Simple labellers look at each text and vote good, bad or neither.
2. Their votes are counted over all documents. Expectation-maximisation on the
   counted vote patterns estimates how far each labeller can be trusted, and
   from that the probability that a document with a given pattern is good.
3. These probabilities train a linear scorer on hashed character shapes, which
   also judges texts on which the labellers say little.

Only the table of vote patterns (at most 3 to the number of labellers rows) and
the training sample (``SAMPLE_ROWS`` documents at most) reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.signals import SIGNAL_NAMES, shape_features, surface_signals

ABSTAIN, GOOD, BAD = 0, 1, 2
SAMPLE_ROWS = 10_000
BUCKETS = 4096
KEEP_FROM = 0.5


@dataclass(frozen=True)
class Labeller:
    """Votes bad from ``bad`` on and good up to ``good`` (the other way round where
    ``bad`` is the lower bound); in between it abstains."""

    signal: str
    good: float
    bad: float
    least_words: int = 8

    def vote(self, signals: tuple[float, ...]) -> int:
        value = signals[SIGNAL_NAMES.index(self.signal)]
        if signals[0] < self.least_words:
            return ABSTAIN
        sign = 1 if self.bad > self.good else -1
        if sign * value >= sign * self.bad:
            return BAD
        return GOOD if sign * value <= sign * self.good else ABSTAIN


LABELLERS = (
    Labeller("repeated", good=0.05, bad=0.30),
    Labeller("distinct", good=0.45, bad=0.12, least_words=50),
    Labeller("capitals", good=0.15, bad=0.45),
    Labeller("noise", good=0.05, bad=0.30),
    Labeller("doubled", good=0.05, bad=0.30),
    Labeller("odd_words", good=0.02, bad=0.25),
)


def vote_pattern(text: bytes | None, labellers: tuple[Labeller, ...] = LABELLERS) -> int:
    """All votes on a text as one number in base three; -1 for a text without words."""
    signals = surface_signals(text or b"")
    if not signals[0]:
        return -1
    return sum(labeller.vote(signals) * 3 ** k for k, labeller in enumerate(labellers))


def estimate_labels(patterns: dict[int, int], labellers: int, rounds: int = 100) -> dict[int, float]:
    """Probability that a document is good, for each vote pattern with its count.

    Expectation-maximisation of a model with one class of good text and one class of
    bad text for each labeller, since each knows one kind of bad text only. Within a
    class labellers err independently; an abstention says nothing. The start
    believes every bad vote.
    """
    keys = [p for p in patterns if p >= 0]
    if not keys:
        return {}
    votes = np.array([[p // 3 ** k % 3 for k in range(labellers)] for p in keys])
    counts = np.array([patterns[p] for p in keys], float)
    cast = (votes[:, :, None] == np.array([GOOD, BAD])).astype(float)
    bad = votes == BAD
    share = np.column_stack([~bad.any(axis=1), bad / np.maximum(bad.sum(axis=1, keepdims=True), 1)])
    for _ in range(rounds):
        before, weight = share, counts[:, None] * share
        # one imagined document of each vote keeps every probability positive
        rates = np.einsum("pc,pkv->ckv", weight, cast) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        size = weight.sum(axis=0) + 1
        fit = np.log(size / size.sum()) + np.einsum("pkv,ckv->pc", cast, np.log(rates))
        share = np.exp(fit - fit.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        if np.abs(share - before).max() < 1e-6:
            break
    good = share[:, 0]
    return dict(zip(keys, good.tolist()))


@dataclass
class QualityModel:
    """A fitted scorer: ``weights`` by feature bucket, plus the labels it learned from."""

    weights: np.ndarray
    bias: float
    labels: dict[int, float]

    def score_text(self, text: bytes | None) -> float:
        """0 (bad) to 1 (good); 0 for a null text or one without words."""
        if not (text and text.split()):
            return 0.0
        buckets, values = shape_features(text, len(self.weights))
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[buckets] @ values, -30, 30))))

    def score(self, text: Column) -> Column:
        """The score of a text column."""
        return _per_text(self.score_text, "double", pa.float64())(text)


def _per_text(function: Callable, spark_type: str, arrow_type: pa.DataType) -> Callable:
    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array((function(text.as_py()) for text in texts.cast(pa.binary())), arrow_type)
    return apply


def _train(samples: list, labels: dict[int, float], steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient steps of adaptive size."""
    target = np.array([labels[s.pattern] for s in samples])
    rows = np.repeat(np.arange(len(samples)), [len(s.buckets) for s in samples])
    columns = np.concatenate([s.buckets for s in samples]).astype(np.int64)
    values = np.concatenate([s.values for s in samples])
    scale = np.sqrt(np.bincount(columns, values ** 2, BUCKETS) / len(samples)) + 1e-3
    values = values / scale[columns]
    weights = np.zeros(BUCKETS + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns] * values, len(samples)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target
        slope = np.append(np.bincount(columns, error[rows] * values, BUCKETS), error.sum()) / len(samples)
        slope[:-1] += 1e-4 * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1] / scale, float(weights[-1])


def fit_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn what good text looks like in ``docs``.

    Votes are counted over all rows. At most ``sample_rows`` rows, drawn by a hash
    of the text, train the scorer. With no text to learn from, every text that
    has words counts as good.
    """
    text = F.col(text_col)
    pattern = _per_text(vote_pattern, "int", pa.int32())
    counted = docs.groupBy(pattern(text).alias("pattern")).count().collect()
    labels = estimate_labels({r["pattern"]: r["count"] for r in counted}, len(LABELLERS))
    total = sum(r["count"] for r in counted if r["pattern"] >= 0)
    if not total:
        return QualityModel(np.zeros(BUCKETS), 30.0, labels)
    share = min(1.0, sample_rows / total)

    def features(batches):
        for batch in batches:
            texts = [t for t in batch.column(0).cast(pa.binary()).to_pylist() if t and t.split()]
            found = [shape_features(t, BUCKETS) for t in texts]
            yield pa.record_batch({
                "draw": pa.array(map(zlib.crc32, texts), pa.int64()),
                "pattern": pa.array(map(vote_pattern, texts), pa.int32()),
                "buckets": pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                "values": pa.array([v for _, v in found], pa.list_(pa.float64()))})

    drawn = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    samples = (drawn.select(text).mapInArrow(features, "draw bigint, pattern int, buckets array<int>, values array<double>")
               .orderBy("draw", "pattern", "buckets").limit(sample_rows).collect())  # the same rows every time
    samples = [s for s in samples if s.pattern in labels]
    if not samples:
        return QualityModel(np.zeros(BUCKETS), 30.0, labels)
    return QualityModel(*_train(samples, labels), labels)


def judge_quality(docs: DataFrame, text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``keep``, by a model fitted on ``docs``.

    Every row gets a score. Null texts and texts without words score 0 and are not
    kept; repeated texts score alike. Columns of these two names are replaced.
    """
    model = fit_quality(docs, text_col)
    scored = docs.withColumn("quality_score", model.score(F.col(text_col)))
    return scored.withColumn("keep", F.col("quality_score") >= keep_from)
