"""Quality scores by a factorisation machine.

A text's features are its distinct words, hashed into buckets, the shares of
letters, digits, signs, spaces and repeated words, each cut into steps, and its
length as metadata.  Every feature has a weight and a short vector; the score adds the
weights and, for each pair of features, the product of their vectors.  The sum
over all pairs is half of the squared sum less the sum of squares, so scoring
takes time in proportion to the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.samples import CLASSES, byte_shares, labelled_sample
from clickflow.llm.words import hashed_words

#: Labelled documents to learn from, at most.
SAMPLE = 8_000
BUCKETS, RANK = 1 << 15, 6
#: Steps into which each share and the length are cut.
LEVELS = 12
#: The length, the byte classes, words met before and words equal to the one before.
STEPPED = 1 + len(CLASSES) + 2
SIZE = BUCKETS + LEVELS * STEPPED


@dataclass(frozen=True)
class Machine:
    """Bias, weights and vectors by feature."""
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def odds(self, features: list[np.ndarray], values: list[np.ndarray]) -> np.ndarray:
        """Log-odds of good quality for each row."""
        if not features:
            return np.zeros(0)
        index, value = np.concatenate(features), np.concatenate(values)
        starts = np.cumsum([0, *map(len, features)])[:-1]
        scaled = self.vectors[index] * value[:, None]
        sums, squares = np.add.reduceat(scaled, starts), np.add.reduceat(scaled ** 2, starts)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + (sums ** 2 - squares).sum(axis=1) / 2


def text_features(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Feature numbers and values of each row; the words of a row weigh as much as one step together."""
    shares = byte_shares(texts)
    length = np.minimum(np.log2(1 + shares[:, 0]) / 2, LEVELS - 1)
    first_of_step = BUCKETS + LEVELS * np.arange(STEPPED)
    features, values = [], []
    for row, words, bounds in hashed_words(texts):
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), row):
            own = words[a:b]
            kinds = np.unique(own)
            repeated = [1 - len(kinds) / (b - a), (own[1:] == own[:-1]).mean() if b - a > 1 else 0] if b > a else [0, 0]
            steps = np.append(length[i], np.sqrt(np.append(shares[i, 1:], repeated)) * (LEVELS - 1)).round().astype(np.int64)
            buckets = np.unique((kinds % np.uint64(BUCKETS)).astype(np.int64))
            features.append(np.append(first_of_step + steps, buckets))
            values.append(np.append(np.ones(STEPPED), np.full(len(buckets), 1 / np.sqrt(max(len(buckets), 1)))))
    return features, values


def fit(features: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, passes: int = 12,
        batch: int = 128, rate: float = 0.03, shrink: float = 1e-5) -> Machine:
    """Train on log-loss with AdaGrad over small batches in a fixed order."""
    rng = np.random.default_rng(5)
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(SIZE), rng.normal(0, 0.02, (SIZE, RANK)))
    seen, seen_vectors = np.full(SIZE, 1e-3), np.full((SIZE, RANK), 1e-3)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            own, value = [features[r] for r in rows], [values[r] for r in rows]
            error = 1 / (1 + np.exp(-np.clip(machine.odds(own, value), -30, 30))) - labels[rows]
            lengths = [len(o) for o in own]
            index, x = np.concatenate(own), np.concatenate(value)
            wrong = np.repeat(error, lengths) * x
            scaled = machine.vectors[index] * x[:, None]
            sums = np.repeat(np.add.reduceat(scaled, np.cumsum([0, *lengths])[:-1]), lengths, axis=0)
            used, place = np.unique(index, return_inverse=True)
            slope = np.bincount(place, wrong) + shrink * machine.weights[used]
            slopes = np.column_stack([np.bincount(place, wrong * (sums - scaled)[:, k]) for k in range(RANK)])
            slopes += shrink * machine.vectors[used]
            seen[used] += slope ** 2
            seen_vectors[used] += slopes ** 2
            machine.weights[used] -= rate * slope / np.sqrt(seen[used])
            machine.vectors[used] -= rate * slopes / np.sqrt(seen_vectors[used])
    return machine


def _sampled(batches):
    for batch in batches:
        features, values = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array([f.astype(np.int32).tobytes() for f in features], pa.binary()),
             pa.array([v.astype(np.float32).tobytes() for v in values], pa.binary())],
            ["id", "label", "features", "values"])


def train(docs: DataFrame, labels: DataFrame, use: Column, rows: int = SAMPLE,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Machine:
    """Train on at most ``rows`` documents whose label ``use`` admits; label 1 is good.

    Only the sample's feature numbers reach Spark's driver.  Without any
    labelled document every text gets a score of one half.
    """
    sample = labelled_sample(docs, labels, label_col, use, rows, id_col, text_col)
    id_type = sample.schema["id"].dataType.simpleString()
    found = sorted(sample.mapInArrow(_sampled, f"id {id_type}, label int, features binary, values binary").collect(),
                   key=lambda r: r.id)
    if not found:
        return Machine(0.0, np.zeros(SIZE), np.zeros((SIZE, RANK)))
    return fit([np.frombuffer(r.features, np.int32) for r in found],
               [np.frombuffer(r["values"], np.float32) for r in found], np.array([float(r.label) for r in found]))


def quality(machine: Machine, text: Column | str) -> Column:
    """Chance from 0 to 1 that a text is good; a null text scores as an empty one."""
    weights = machine.vectors.astype(np.float32)
    small = Machine(machine.bias, machine.weights.astype(np.float32), weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = np.concatenate([np.zeros(0)] + [small.odds(*text_features(texts[i:i + 256]))
                                               for i in range(0, len(texts), 256)])
        return pa.array(1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30))), pa.float64())
    return score(text)
