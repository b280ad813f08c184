import random
import re

import pytest

from clickflow.llm.shingle_join import _links_between_parts, _whole_sets, near_duplicates

SCHEMA = "doc_id long, text string, set_id string, n string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    """Compare every pair and follow the links."""
    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        least[root(i)] = min(least.get(root(i), r[0]), r[0])
    return sorted((r[0], len(sets[i]), least[root(i)]) for i, r in enumerate(rows))


def corpus(seed, count):
    """Copies of a few texts with words changed at every distance from the limit."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=60)
    texts = []
    while len(texts) < count:
        base = rng.choices(words, k=rng.choice([3, 8, 40, 120]))
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                copy += rng.choices(words, k=rng.randrange(12))
            texts.append(" ".join(copy))
    return texts[:count]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_pairs(spark, seed):
    texts = corpus(seed, 500)
    texts += [None, "", "  \n", "one", "ONE", "Ünique word", "ünique word", "x" * 3_000_000, " a b c d e f " * 100_000]
    random.Random(seed).shuffle(texts)
    rows = [(i * 3 + 5, t, "x", None) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_hot_group_of_copies_and_empty_table(spark):
    base = [f"t{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i % 97] + [f"own{i}"] + base[i % 97 + 1:]), "", "") for i in range(700)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 700
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = [(7, text, "", ""), (7, text, "", ""), (None, text, "", ""), (None, "alone", "", ""), (9, None, "", "")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})"
        for i, n, c in [(7, 3, 7), (7, 3, 7), (None, 3, 7), (None, 1, None), (9, 0, 9)])


def test_matrix_alone_finds_every_link(spark):
    texts = corpus(5, 300)
    sets = (spark.createDataFrame([(t,) for t in texts], "text string")
            .mapInArrow(lambda b: _whole_sets(b, 5), "set_id long, n long, tokens binary").dropDuplicates(["set_id"]))
    apart = sets.selectExpr("*", "set_id as part", "set_id as unit").cache()
    rows = [(r.set_id, set(zip(*[iter(r.tokens)] * 8))) for r in apart.collect()]
    want = {frozenset((a, b)) for i, (a, s) in enumerate(rows) for b, t in rows[:i] if 100 * len(s & t) >= 80 * len(s | t)}
    got = [tuple(r) for r in _links_between_parts(apart, 80).collect()]
    assert len(want) > 50 and {frozenset(e) for e in got} == want
