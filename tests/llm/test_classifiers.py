"""Held-out accuracy of the toxicity and quality classifiers on corpora that the tests build."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import quality, toxicity
from clickflow.llm.quality import RANK, Machine
from clickflow.llm.samples import in_fold

WORDS = [f"word{i}" for i in range(400)]
#: Stand-ins for insults, made up for the test.
INSULTS = [f"grubble{c}" for c in "abcdefghijkl"]
SCHEMA = "doc_id long, text string, label string, score string"


def labelled(spark, make, count=700):
    """Documents and labels; every fifth document has no label, and odd rows are mixed in."""
    rng = random.Random(6)
    rows = [(i, *make(rng)) for i in range(count)]
    docs = [(i, text, "clash", None) for i, text, _ in rows]
    docs += [(5000, None, "", ""), (5001, "", "", ""), (5002, "long " * 200_000, "", ""), (None, "no id", "", ""), docs[3]]
    labels = [(i, label) for i, _, label in rows if i % 5] + [(3, rows[3][2]), (5000, None), (None, 1), (9999, 0)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, mark int"), dict(
        (i, label) for i, _, label in rows)


def accuracy(scored, truth):
    held = [(r.s >= 0.5) == bool(truth[r.doc_id]) for r in scored if r.doc_id in truth and r.held]
    assert len(held) > 80
    return np.mean(held)


def toxic_or_not(rng):
    toxic = rng.random() < 0.25
    words = rng.choices(WORDS, k=rng.randrange(10, 200))
    for _ in range(rng.randrange(2, 6) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words), int(toxic)


def good_or_not(rng):
    good = rng.random() < 0.6
    words = rng.choices(WORDS, k=rng.randrange(20, 200))
    if good:
        return ". ".join(" ".join(words[i:i + 8]).capitalize() for i in range(0, len(words), 8)), 1
    return " ".join(rng.choice(["$$$", w.upper(), f"{w}!!!"]) for w in words), 0


@pytest.mark.parametrize("train,score,make", [(toxicity.train, toxicity.toxicity, toxic_or_not),
                                              (quality.train, quality.quality, good_or_not)])
def test_held_out_accuracy_and_odd_rows(spark, train, score, make):
    docs, labels, truth = labelled(spark, make)
    held = in_fold(F.col("doc_id"), 5, 0)
    model = train(docs, labels, ~held, label_col="mark")
    scored = docs.select("doc_id", held.alias("held"), score(model, "text").alias("s")).collect()
    assert len(scored) == docs.count() and all(0 <= r.s <= 1 for r in scored)
    assert accuracy(scored, truth) > 0.95
    by_id = {r.doc_id: r.s for r in scored}
    assert by_id[5000] == by_id[5001]


@pytest.mark.parametrize("train,score", [(toxicity.train, toxicity.toxicity), (quality.train, quality.quality)])
def test_without_labels_or_documents(spark, train, score):
    docs = spark.createDataFrame([(1, "a text", "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, mark int")
    model = train(docs, labels, F.lit(True), label_col="mark")
    assert 0 <= docs.select(score(model, "text").alias("s")).first().s <= 0.5
    assert docs.limit(0).select(score(model, "text")).collect() == []


def test_label_model_recovers_the_hidden_label():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.2
    fires = np.where(truth[:, None], rng.uniform(0.4, 0.9, 12), rng.uniform(0.01, 0.05, 12))
    votes = rng.random(fires.shape) < fires
    votes[:, 11] = votes[:, 10]  # one voter copies another
    belief = toxicity.label_model(votes, 0.2)
    assert ((belief > 0.5) == truth).mean() > 0.97


def test_pairs_by_squares_equal_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    machine = Machine(0.3, rng.normal(size=50), rng.normal(size=(50, RANK)))
    rows = [rng.choice(50, n, replace=False) for n in (1, 2, 9)]
    values = [rng.random(len(r)) for r in rows]
    expected = [0.3 + machine.weights[r] @ x + sum(
        machine.vectors[r[i]] @ machine.vectors[r[j]] * x[i] * x[j] for i in range(len(r)) for j in range(i))
        for r, x in zip(rows, values)]
    assert np.allclose(machine.odds(rows, values), expected)


def test_rare_insults_of_a_second_language_are_learned(spark):
    """One text in nine is in the second language, whose insults differ and stand in few texts each."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        second, toxic = rng.random() < 0.11, rng.random() < 0.3
        text = [f"{'mot' if second else 'word'}{min(int(rng.expovariate(0.01)), 900)}" for _ in range(rng.randrange(20, 120))]
        for _ in range(rng.randrange(2, 6) if toxic else 0):
            # Made-up insults.
            text.insert(rng.randrange(len(text)), rng.choice([f"{'brelque' if second else 'grubble'}{c}" for c in "abcdefghij"]))
        rows.append((i, " ".join(text), int(toxic), second))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, second boolean")
    held = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), ~held)
    scored = docs.where(held).select("toxic", "second", (toxicity.toxicity(model, "text") >= 0.5).alias("found")).collect()
    found = [r.found for r in scored if r.toxic and r.second]
    assert len(found) > 10 and np.mean(found) > 0.9
    assert np.mean([r.found for r in scored if not r.toxic]) < 0.01


def test_copies_of_one_toxic_text_do_not_hide_the_others(spark):
    rng = random.Random(9)
    rows = [toxic_or_not(rng) for _ in range(1200)]
    # One long toxic text with many near copies, and one clean text with as many.
    for label in (1, 0):
        long = [f"{'rare' if n % 3 else 'word'}{n}" for n in rng.sample(range(400), 300)] + INSULTS[:3] * label
        rows += [(" ".join(rng.choice(WORDS) if rng.random() < 0.03 else w for w in long), label) for _ in range(800)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    held = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), ~held)
    scored = docs.where(held).select("doc_id", "toxic", (toxicity.toxicity(model, "text") >= 0.5).alias("found")).collect()
    for own in ([r for r in scored if r.doc_id < 1200], [r for r in scored if r.doc_id >= 1200]):
        assert np.mean([r.found == bool(r.toxic) for r in own]) > 0.95


def test_many_voters_do_not_silence_each_other():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.1
    votes = rng.random((4000, 150)) < np.where(truth[:, None], 0.03, 0.0002)
    belief = toxicity.label_model(votes, 0.1)
    some = votes.sum(axis=1) > 1
    assert (belief[truth & some] > 0.5).mean() > 0.95 and (belief[~truth] > 0.5).mean() < 0.05
