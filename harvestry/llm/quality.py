"""Document quality by logistic regression over hashed word n-grams.

The model learns with follow-the-regularised-leader updates: each weight keeps the sum of
its gradients and of their squares, and is zero until the gradients outweigh the L1 term,
so it ends up sparse. Documents are scored as sparse dot products with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.labelled import fitted, training_sample
from harvestry.llm.words import SPACE, Words, hashed_words, mix

#: Weights of the model: 2 to this power.
BITS = 18
#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 8_000
PASSES = 3
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text: (text, feature, value), sorted by text.
    A feature's value is its share of the text's features to the power 1/2, so that all
    texts have length 1 whatever their number of words."""
    follows = words.text[1:] == words.text[:-1]
    pairs = mix(words.hash[:-1] * _PAIR + words.hash[1:])[follows]
    text = np.concatenate([words.text, words.text[1:][follows]])
    slot = np.concatenate([words.hash, pairs]) >> np.uint64(64 - BITS)
    key, count = np.unique(text.astype(np.int64) << BITS | slot.astype(np.int64), return_counts=True)
    text, slot = key >> BITS, key & (2**BITS - 1)
    total = np.bincount(text, weights=count, minlength=len(words.offsets) - 1)
    return text, slot, np.sqrt(count / total[text])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Model(NamedTuple):
    weights: np.ndarray
    bias: float

    def score(self, words: Words) -> np.ndarray:
        text, slot, value = features(words)
        dots = np.bincount(text, weights=self.weights[slot] * value, minlength=len(words.offsets) - 1)
        return logistic(dots + self.bias)


def fit(texts: pa.Array, labels: np.ndarray, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> Model:
    """Follow-the-regularised-leader over the texts, ``PASSES`` times in random order.
    Without texts the model is undecided: it scores everything 0.5."""
    rows = []
    for words in hashed_words(texts, SPACE):
        text, slot, value = features(words)
        cuts = np.searchsorted(text, np.arange(len(words.offsets)))
        rows += [(slot[a:b], value[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    z, n = np.zeros(2**BITS), np.zeros(2**BITS)
    bias = bias_squares = 0.0
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in random.permutation(len(rows)):
            slot, value = rows[i]
            zs, ns = z[slot], n[slot]
            w = np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))
            error = logistic(w @ value + bias) - labels[i]
            g = error * value
            z[slot] += g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[slot] += g * g
            bias_squares += error * error
            bias -= 0.5 * error / (1 + np.sqrt(bias_squares))
    weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return Model(weights.astype(np.float32), float(bias))


def scored(docs: DataFrame, model) -> DataFrame:
    """(doc_id, score) of every text by ``model.score``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], SPACE):
                scores = np.asarray(shared.value.score(words), dtype=np.float64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][words.rows], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, use: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """One row (doc_id, score, predicted) per document; a score of at least 0.5 predicts
    good quality. The model learns from at most ``rows`` labelled documents for which
    ``use`` holds. Null and empty texts get the score of a text without words; if nothing is
    labelled, all scores are 0.5. Only the text is an input; other columns are ignored."""
    model = fitted(training_sample(docs, labels, "quality", use, rows), fit)
    return scored(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
