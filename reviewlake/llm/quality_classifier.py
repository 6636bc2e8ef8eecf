"""Quality scores from a naive Bayes support vector machine.

Features are indicators of hashed byte n-grams.  Each is scaled by the log of
its class-count ratio, the vector is brought to unit length, and a linear
model with hinge loss is fitted by dual coordinate descent.  A logistic curve
fitted on labelled documents that the model did not see turns margins into
probabilities.

Labels are read only for a bounded sample; all documents are scored where
they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.tables import text_or_empty

HASH_BITS = 18
GRAMS = (3, 5)
SAMPLE_DOCUMENTS = 4_000
MIX = np.uint32(0x9E3779B1)


def indicators(text: str, seen: np.ndarray) -> np.ndarray:
    """Distinct hashed n-grams of the text; ``seen`` is an all-false scratch
    array of 2**HASH_BITS flags and is left so."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    for n in GRAMS:
        if len(data) >= n:
            h = np.zeros(len(data) - n + 1, np.uint32)
            for k in range(n):
                h *= np.uint32(16777619)
                h ^= data[k : len(data) - n + 1 + k]
            h *= MIX
            h >>= np.uint32(32 - HASH_BITS)
            seen[h] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


@dataclass(frozen=True)
class Model:
    """``ratios`` scale the indicators, ``weights`` are the linear model's on
    the scaled ones; ``slope`` and ``shift`` place margins on the curve."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        scale = self.ratios[features]
        length = np.sqrt(np.dot(scale, scale))
        return float(np.dot(self.weights[features], scale) / length + self.bias) if length else self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << HASH_BITS))
    for features, label in zip(rows, labels, strict=True):
        counts[label][features] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def fit_margins(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 8) -> Model:
    """Dual coordinate descent for the hinge loss; both classes weigh alike."""
    ratios = log_count_ratios(rows, labels)
    scaled = []
    for features in rows:
        scale = ratios[features]
        scaled.append(scale / (np.sqrt(np.dot(scale, scale)) or 1.0))
    limit = cost * len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            sign = 1.0 if labels[i] else -1.0
            gradient = sign * (np.dot(weights[rows[i]], scaled[i]) + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), limit[labels[i]])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign
                weights[rows[i]] += step * scaled[i]
                bias += step
                alpha[i] = new
    return Model(ratios, weights, bias)


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton's method on labels
    drawn slightly towards each other (Platt's correction)."""
    n = np.bincount(labels, minlength=2)
    target = np.where(labels == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x = np.column_stack([margins, np.ones_like(margins)])
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, x.T @ (p - target))
    return max(float(beta[0]), 1e-3), float(beta[1])


def train(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on all rows, with a curve from a model that saw three quarters.

    With labels of one class only, or none, every score is that class's share
    (0.5 without labels)."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        flat = np.zeros(1 << HASH_BITS)
        return Model(flat, flat, 0.0, 1.0, float(np.log(share / (1 - share))))
    model, apart = fit_margins(rows, labels), np.arange(len(rows)) % 4 == 0
    slope, shift = 4.0, 0.0
    if min(np.bincount(labels[~apart], minlength=2)) and min(np.bincount(labels[apart], minlength=2)):
        partial = fit_margins([r for r, a in zip(rows, apart, strict=True) if not a], labels[~apart])
        margins = np.array([partial.margin(r) for r, a in zip(rows, apart, strict=True) if a])
        slope, shift = fit_curve(margins, labels[apart])
    return Model(model.ratios, model.weights, model.bias, slope, shift)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit on at most ``max_documents`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Rows with a null are
    ignored; a document labelled both ways counts as bad.  The sample is drawn
    by a hash of doc_id, so it does not depend on partitioning.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sample = (
        known.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << HASH_BITS, bool)
        for batch in batches:
            found = [indicators(t.as_py(), seen) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "quality", "features"],
            )

    chosen = (
        docs.select("doc_id", text_or_empty().alias("text"))
        # At most max_documents rows of two numbers.
        .join(F.broadcast(sample), "doc_id")
        .mapInArrow(extract, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, features array<int>")
        .toArrow()
    )
    order = np.argsort(chosen.column("doc_id").to_numpy(), kind="stable")
    rows = chosen.column("features")
    return train([rows[int(i)].values.to_numpy() for i in order], chosen.column("quality").to_numpy()[order])


def quality_score(model: Model) -> Callable[[Column], Column]:
    """A function of a text column that gives its score from 0 to 1.

    Only the text is looked at, whole.  A null text counts as empty, and an
    empty text gets the score of a document without features.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        seen = np.zeros(1 << HASH_BITS, bool)
        return pa.array([model.score(indicators(t.as_py() or "", seen)) for t in texts], pa.float64())

    return score
