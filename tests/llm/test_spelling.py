"""Spelling variants against comparing every two words."""

import random
from collections import Counter

import pytest

from clickflow.llm.spelling import near_counts, variants, words_of


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(shortest):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(shortest, shortest + 4))) for _ in range(150)]
    return Counter(rng.choices(base, k=4000)) + Counter({"aaaaa": 9, "aaaaaa": 40, "aaaa": 90, "aaaaaaa": 3})


@pytest.mark.parametrize("indexed", [1 << 14, 3])
@pytest.mark.parametrize("shortest", [1, 5])
def test_near_words_equal_full_comparison(spark, indexed, shortest):
    counts = made_up_words(shortest)
    got = near_counts(spark.createDataFrame(list(counts.items()), "word string, n long"), indexed).collect()
    want = {}
    for word in counts:
        near = sorted((-counts[o], o) for o in counts if one_apart(word, o))
        if near:
            want[word] = (len(near), near[0][1], -near[0][0])
    assert {r.word: tuple(r)[1:] for r in got} == want


def test_forms_and_roots(spark):
    # Made-up misspellings in a chain: each step is at least twice as frequent.
    counts = {"colur": 3, "colour": 6, "colours": 12, "colourss": 24, "coloursss": 48, "coloursssx": 96, "lonely": 7, "rare": 99, "seldom": 2}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")]
    got = {r.word: tuple(r)[1:] for r in variants(spark.createDataFrame(rows, "word string, root string")).collect()}
    assert got["colur"] == ("colour", "coloursssx", 3, 1, 6) and got["colourss"] == ("coloursss", "coloursssx", 24, 2, 48)
    assert got["lonely"] == (None, "lonely", 7, 0, None) and not {"rare", "seldom"} & set(got)
    assert variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉTÉ x2y naïve\nabc"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(r.word for r in words_of(docs, shortest=3).collect()) == sorted(["straße", "ÉtÉ", "naïve", "abc"])
