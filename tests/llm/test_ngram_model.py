"""The backoff automaton against the smoothing formula worked out token by token."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.llm.ngram_model import log_probabilities

TEXTS = ["The cat sat on the mat", "the cat SAT", None, "", " \t\n", "on the mat the cat the cat sat", "dog", "a b a b a b a b c",
         "the cat sat on the mat", "Él the\x0bcat\x0c\x1csat"]


def words(text):
    for space in "\t\n\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    return ["<s>", *"".join(c.lower() if c < "\x80" else c for c in text).split(" "), "</s>"]


def expected(texts, learn, strengths):
    seqs = [[w for w in words(t) if w] for t in texts]
    counts = Counter()
    for seq, use in zip(seqs, learn):
        for n in range(1, len(strengths) + 2):
            counts.update(tuple(seq[i:i + n]) for i in range(len(seq) - n + 1) if use)
    single = {g[0]: c for g, c in counts.items() if len(g) == 1 and g[0] != "<s>"}
    total, kinds = sum(single.values()), len(single)

    def chance(seq, i, n):
        if n == 1:
            return (single.get(seq[i], 0) + 0.5) / (total + 0.5 * (kinds + 1))
        lower = chance(seq, i, n - 1)
        if i < n - 1:
            return lower
        gram = tuple(seq[i - n + 1:i + 1])
        return (counts[gram] + strengths[n - 2] * lower) / (counts[gram[:-1]] + strengths[n - 2])

    return [(len(s) - 1, sum(w in single for w in s[1:]), total, sum(math.log10(chance(s, i, 1)) for i in range(1, len(s))),
             sum(math.log10(chance(s, i, len(strengths) + 1)) for i in range(1, len(s)))) for s in seqs]


@pytest.mark.parametrize("strengths, block, bucket", [((3.0,), 1 << 19, 1 << 22), ((3.0,), 4, 5), ((3.0, 0.5), 1 << 19, 1 << 22),
                                                      ((3.0, 0.5), 1, 7), ((), 3, 5)])
def test_scores_equal_the_formula(spark, strengths, block, bucket):
    rows = [(i // 2 if i < 8 else None, t, i % 3 != 1, "x") for i, t in enumerate(TEXTS)]  # ids repeat and are null
    docs = spark.createDataFrame(rows, "doc_id int, text string, use boolean, row string").repartition(3)
    got = log_probabilities(docs, F.col("use"), strengths, block=block, bucket=bucket).collect()
    want = [(r[0], r[2], *e) for r, e in zip(rows, expected(TEXTS, [r[2] for r in rows], strengths))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2], round(r[6], 6))
    assert len(got) == len(want)
    for mine, right in zip(sorted(map(tuple, got), key=order), sorted(want, key=order)):
        assert mine[:5] == right[:5] and mine[5:] == pytest.approx(right[5:], abs=1e-9)


def test_nothing_to_learn_from_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id int, text string")
    row = log_probabilities(docs, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
    assert log_probabilities(docs.limit(0), F.lit(True)).count() == 0
