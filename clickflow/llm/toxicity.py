"""Toxicity scores by weak supervision.

Many simple voters look at a text: one per lexicon word, and patterns such as two
lexicon words close together or shouting.  The lexicon is drawn from a bounded
sample of labelled documents: words more frequent in toxic ones than chance
allows, given how many words there are.  A
generative model with a hidden true label then estimates, from the votes alone
and the share of toxic documents, how often each voter fires on toxic and on
clean texts, and which voters fire together beyond that; such voters share their
weight.  The model's posterior labels train a logistic regression on the lexicon's
words, which scores all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.samples import byte_shares, distinct_words, labelled_sample
from clickflow.llm.words import hashed_words, mix

#: Labelled documents to learn from, at most.
SAMPLE = 12_000
#: Lexicon voters at most, and how many toxic documents must have a word before it joins the lexicon.
LEXICON, SUPPORT = 400, 3
#: Voters share their weight if they correlate by more than this; less is chance, but would add up over many voters.
TOGETHER = 0.1
NEAR = 40


@dataclass(frozen=True)
class Classifier:
    """Weights of known words (sorted hashes) and the score of a text without any."""
    words: np.ndarray
    weights: np.ndarray
    base: float


def different(docs: list[np.ndarray], bands: int = 8, alike: float = 0.5) -> list[int]:
    """Numbers of the documents that are no copy or near copy of an earlier one, by their sets of words.

    Copies share the smallest of their words' hashes in one of a few ``bands`` of
    four orders, mostly; documents that do are compared.  Without this every word of
    a text with many copies would look typical of its label.
    """
    filled = [i for i, words in enumerate(docs) if len(words)]
    if not filled:
        return list(range(len(docs)))
    words, starts = np.concatenate([docs[i] for i in filled]), np.cumsum([0, *(len(docs[i]) for i in filled[:-1])])
    least = np.stack([np.minimum.reduceat(mix(words ^ np.uint64(0x9E3779B97F4A7C15 * n % 2 ** 64)), starts)
                      for n in range(1, 4 * bands + 1)])
    copies, met = set(), {}
    for place, i in enumerate(filled):
        for band in range(bands):
            first = met.setdefault((band, least[4 * band:4 * band + 4, place].tobytes()), i)
            if first != i and i not in copies:
                shared = len(np.intersect1d(docs[first], docs[i], assume_unique=True))
                if shared >= alike * (len(docs[first]) + len(docs[i]) - shared):
                    copies.add(i)
    return [i for i in range(len(docs)) if i not in copies]


def lexicon(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Hashes of the words typical of toxic documents, the most telling first.

    Most documents with such a word are toxic, and so many more than on average that
    less than one of all words would get there by chance.
    """
    words, index = np.unique(np.concatenate([np.zeros(0, np.uint64), *docs]), return_inverse=True)
    toxic = np.repeat(labels, [len(d) for d in docs])
    inside, outside = (np.bincount(index[toxic == label], minlength=len(words)) for label in (1, 0))
    tried, prior = inside + outside >= SUPPORT, labels.mean()
    share = inside / (inside + outside)
    # Chernoff's bound on the chance of such a share, as a negative logarithm.
    surprise = inside * np.log(share.clip(1e-9) / prior) + outside * np.log((1 - share).clip(1e-9) / (1 - prior))
    found = np.flatnonzero((inside >= SUPPORT) & (share > max(0.5, prior)) & (surprise > np.log(max(tried.sum(), 1))))
    return words[found[np.lexsort((words[found], -surprise[found]))][:LEXICON]]


def pattern_votes(texts: pa.Array, insults: np.ndarray) -> np.ndarray:
    """Per row: any lexicon word, two within ``NEAR`` words, a share of 1 in 100, shouting with one."""
    known, out = np.sort(insults), np.zeros((len(texts), 4), bool)
    capitals = byte_shares(texts)[:, 3]
    for first, words, bounds in hashed_words(texts, plain=True):
        hit = np.flatnonzero(np.isin(words, known))
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
            own = hit[np.searchsorted(hit, a):np.searchsorted(hit, b)]
            if len(own):
                out[row] = [True, len(own) > 1 and np.diff(own).min() <= NEAR, 100 * len(own) >= b - a,
                            capitals[row] > 0.5]
    return out


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior chance of a toxic text for each row of votes (rows x voters, true where one fires)."""
    votes = votes.astype(float)
    belief = np.where(votes.any(axis=1), 0.9, prior / 10)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        on = (belief @ votes + 0.5) / (belief.sum() + 1)
        off = ((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 1)
        # What two voters have in common beyond the hidden label, as a correlation.
        rest = votes - np.outer(belief, on) - np.outer(1 - belief, off)
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        share = 1 / np.where(together > TOGETHER, together, 0).sum(axis=1).clip(1)
        odds = np.log(prior / (1 - prior)) + votes @ (share * np.log(on / off)) \
            + (1 - votes) @ (share * np.log((1 - on) / (1 - off)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_words(docs: list[np.ndarray], target: np.ndarray, steps: int = 300, shrink: float = 1e-5) -> Classifier:
    """Logistic regression on the presence of words, with Adam over the whole sample."""
    words, column = np.unique(np.concatenate([np.zeros(0, np.uint64), *docs]), return_inverse=True)
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    weights, base = np.zeros(len(words)), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        odds = base + np.bincount(row, weights[column], minlength=len(docs))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) / len(docs)
        slope = np.append(np.bincount(column, error[row], minlength=len(words)) + shrink * np.sign(weights), error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, base = weights - move[:-1], base - move[-1]
    return Classifier(words, weights, base)


def _sampled(batches):
    for batch in batches:
        words = distinct_words(batch.column("text"), plain=True)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([w.tobytes() for w in words], pa.binary())],
                                         ["id", "label", "text", "words"])


def _votes(batches, insults):
    for batch in batches:
        votes = pattern_votes(batch.column("text"), insults)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in votes], pa.binary())],
                                         ["id", "votes"])


def train(docs: DataFrame, labels: DataFrame, use: Column, rows: int = SAMPLE,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Train on at most ``rows`` documents whose label ``use`` admits.

    Only word hashes and votes of the sample reach Spark's driver.  Without a
    labelled document of both kinds every text gets the same low score.
    """
    sample = labelled_sample(docs, labels, label_col, use, rows, id_col, text_col)
    id_type = sample.schema["id"].dataType.simpleString()
    found = sorted(sample.mapInArrow(_sampled, f"id {id_type}, label int, text string, words binary")
                   .select("id", "label", "words").collect(), key=lambda r: r.id)
    truth = np.array([r.label for r in found], int)
    if not 0 < truth.sum() < len(truth):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    words = [np.frombuffer(r.words, np.uint64) for r in found]
    kept = different(words)
    found, words, truth = [found[i] for i in kept], [words[i] for i in kept], truth[kept]
    if not 0 < truth.sum() < len(truth):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    insults = lexicon(words, truth)
    patterns = {r.id: np.frombuffer(r.votes, bool) for r in sample.mapInArrow(
        lambda batches: _votes(batches, insults), f"id {id_type}, votes binary").collect()}
    votes = np.column_stack([np.array([np.isin(insults, w) for w in words]).reshape(len(words), -1),
                             np.array([patterns[r.id] for r in found])])
    return fit_words([np.intersect1d(w, insults) for w in words], label_model(votes, truth.mean()))


def toxicity(model: Classifier, text: Column | str) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts get the model's base."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [model.base + model.weights[np.isin(model.words, words, assume_unique=True)].sum()
                for words in distinct_words(texts, plain=True)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))), pa.float64())
    return score(text)
