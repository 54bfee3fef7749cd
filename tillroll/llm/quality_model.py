"""Quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The score of a document with features x is

    w0 + sum_i w_i x_i + 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

The last term is the weight of all pairs of features, <v_i, v_j> x_i x_j, in a
time linear in their number. The model is fitted on a bounded sample of
labelled documents; every document is scored on its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text_stats import STATISTICS, statistics

WORD_FEATURES = 1 << 13
N_FEATURES = WORD_FEATURES + len(STATISTICS) + 1
FACTORS = 4
#: Labelled documents used for fitting at most.
MAX_LABELLED = 6000
#: Passes over the sample; more if it is so small that these are fewer than MIN_STEPS steps.
EPOCHS, MIN_STEPS = 25, 500
BATCH = 128
DECAY = 1e-4
#: Score from which a document counts as good.
THRESHOLD = 0.3


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values: distinct words, text statistics, and the recorded number of characters (else the text's own)."""
    data = (text or "").encode()
    words = data.split()
    hashed = [zlib.crc32(w) % WORD_FEATURES for w in set(words)]
    recorded = max(0, n_chars) if n_chars is not None else len(text or "")
    values = np.empty(len(hashed) + len(STATISTICS) + 1, np.float32)
    values[: len(hashed)] = 1 / max(1, len(hashed)) ** 0.5
    values[len(hashed) :] = [*statistics(data, words), min(1.0, log1p(recorded) / 14)]
    return np.array([*hashed, *range(WORD_FEATURES, N_FEATURES)], np.int32), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def terms(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each document, the factors times values, and their sums by document."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs, scaled, sums

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 of each document's features."""
        index, value, starts = _joined(rows)
        return 1 / (1 + np.exp(-np.clip(self.terms(index, value, starts)[0].astype(float), -30, 30)))


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(i) for i, _ in rows])
    return np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]), np.cumsum(sizes) - sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Logistic loss by Adam with decaying steps; the same rows give the same model. Without rows all scores are 1/2."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), random.normal(0, 0.05, (N_FEATURES, FACTORS)).astype(np.float32))
    if not rows:
        model.factors[:] = 0
        return model
    rate = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(rate / (1 - rate)))
    moments = [np.zeros_like(a) for a in (model.weights, model.weights, model.factors, model.factors)]
    batches = -(-len(rows) // BATCH)
    epochs = max(EPOCHS, -(-MIN_STEPS // batches))
    step, last = 0, epochs * batches
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            chosen = order[at : at + BATCH]
            index, value, starts = _joined([rows[i] for i in chosen])
            odds, scaled, sums = model.terms(index, value, starts)
            miss = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) / len(chosen)
            doc = np.repeat(np.arange(len(chosen)), np.diff([*starts, len(index)]))
            pull = (miss[doc] * value).astype(np.float32)
            by_weight = np.bincount(index, pull, N_FEATURES).astype(np.float32) + DECAY * model.weights
            towards = pull[:, None] * (sums[doc] - scaled)
            by_factor = np.stack([np.bincount(index, towards[:, f], N_FEATURES) for f in range(FACTORS)], 1).astype(np.float32) + DECAY * model.factors
            step += 1
            pace = 0.02 * (1 - step / (last + 1))
            for array, slope, mean, square in ((model.weights, by_weight, *moments[:2]), (model.factors, by_factor, *moments[2:])):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                array -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            model.bias -= pace * float(miss.sum())
    return model


def _feature_rows(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    return [features(text.as_py(), n) for text, n in zip(batch["text"], batch["n_chars"].to_pylist())]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> FactorisationMachine:
    """Fit on at most `max_labelled` labelled documents; only their features reach the driver."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index, value = zip(*_feature_rows(batch))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"], "label": batch["label"],
                    "index": pa.array([i.tobytes() for i in index], pa.binary()), "value": pa.array([v.tobytes() for v in value], pa.binary()),
                })

    sample = labelled_sample(_columns(docs), labels, label, max_labelled)
    found = sorted(sample.mapInArrow(extract, "doc_id long, label int, index binary, value binary").collect())
    return fit([(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32)) for r in found], np.array([r["label"] for r in found], float))


def _columns(docs: DataFrame) -> DataFrame:
    n_chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(F.col("doc_id").cast("long"), "text", n_chars.alias("n_chars"))


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Rows (doc_id, score): the probability that a document is good, one row per input row.

    `docs` needs `doc_id` and `text`, and may have `n_chars`; other columns are
    ignored. Null and empty texts are scored by their statistics, all 0. An
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                yield pa.record_batch({"doc_id": rows["doc_id"], "score": shared.value.score(_feature_rows(rows))})

    return _columns(docs).mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score at least `threshold`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(text: pd.Series, n_chars: pd.Series) -> pd.Series:
        known = [None if pd.isna(n) else int(n) for n in n_chars]
        rows = list(zip(text, known))
        scores = [shared.value.score([features(t, n) for t, n in rows[at : at + 500]]) for at in range(0, len(rows), 500)]
        return pd.Series(np.concatenate([np.zeros(0), *scores]) >= threshold)

    n_chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.where(good("text", n_chars))
