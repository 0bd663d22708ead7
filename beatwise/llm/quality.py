"""A quality classifier that compresses texts with dictionaries of good and bad examples.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts labelled bad.
A text is compressed with each, in pieces small enough for the dictionaries to matter everywhere;
the difference of the two sizes over the text's length says which examples it resembles. A logistic
curve fitted to other labelled texts turns the difference into the probability of a good label.

Training uses a bounded sample: ``SAMPLE`` documents per label, none over ``SAMPLE_CHARS``
characters, one half for the dictionaries and the other for the curve. Scoring reads every text
whole. Without examples of both labels there is nothing to compare: every text then scores the
share of good labels, or 0.5 if there are no labels at all. NULL texts score as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE, SAMPLE_CHARS = 2000, 20_000
PIECE, DICTIONARY, LEVEL = 2048, 112_640, 3
# Added to a text's length, so that a few bytes of difference say little about very short texts.
LEAST_EVIDENCE = 64


@dataclass
class QualityModel:
    """Trained dictionaries and the logistic curve; ``good`` and ``bad`` are None for a constant."""

    good: bytes | None
    bad: bytes | None
    slope: float
    intercept: float

    def differences(self, texts) -> np.ndarray:
        good, bad = _compressor(self.good), _compressor(self.bad)
        found = np.empty(len(texts))
        for i, text in enumerate(texts):
            data = (text or "").encode()
            saved = 0
            for at in range(0, len(data), PIECE):
                part = data[at:at + PIECE]
                saved += len(bad.compress(part)) - len(good.compress(part))
            found[i] = saved / (len(data) + LEAST_EVIDENCE)
        return found

    def scores(self, texts) -> np.ndarray:
        x = self.differences(texts) if self.good and self.bad else np.zeros(len(texts))
        return _logistic(self.slope * x + self.intercept)

    def score(self, text: Column) -> Column:
        """The probability of a good label as a column expression."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(model.scores(batch.tolist()))

        return scored(text)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False, write_checksum=False)


def _dictionary(texts: list[str]) -> bytes | None:
    pieces = [data[at:at + PIECE] for data in map(str.encode, texts) for at in range(0, len(data), PIECE)]
    size = min(DICTIONARY, sum(map(len, pieces)) // 8)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        return b"".join(pieces)[-DICTIONARY:].rjust(8, b" ") if pieces else None


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression, by Newton's method."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = _logistic(design @ beta)
        slope = design.T @ (weight * (y - p)) - ridge @ beta
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + ridge, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def train_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """Fit a model to ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``: 1 good, 0 bad)."""
    labels = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(share) < 2:
        always = {(): 0.0, (1,): 30.0, (0,): -30.0}[tuple(share)]
        return QualityModel(None, None, 0.0, always)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    texts = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text")
    sample = {}
    for quality in share:
        # twice the sample, as some documents may be missing or too long; at most this many ids are sent
        ids = labels.where(F.col("quality") == quality).select("doc_id").distinct().orderBy(order).limit(2 * SAMPLE)
        rows = texts.join(F.broadcast(ids), "doc_id").orderBy(order, "text").limit(SAMPLE).collect()
        sample[quality] = [r["text"] for r in rows]
    models = {q: _dictionary(t[::2]) for q, t in sample.items()}
    total = sum(share.values())
    prior = float(np.log(share[1] / share[0]))
    if not (models[0] and models[1] and len(sample[0]) > 1 and len(sample[1]) > 1):
        return QualityModel(None, None, 0.0, prior)
    model = QualityModel(models[1], models[0], 0.0, prior)
    rest = [(t, q) for q, texts_ in sample.items() for t in texts_[1::2]]
    y = np.array([q for _, q in rest], dtype=float)
    held = {q: max(1, int((y == q).sum())) for q in share}
    weight = np.array([share[q] / total / held[q] for _, q in rest]) * len(rest)
    model.slope, model.intercept = _fit_curve(model.differences([t for t, _ in rest]), y, weight)
    return model
