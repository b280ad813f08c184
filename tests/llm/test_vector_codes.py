"""Ball k-means against comparing every part with every entry."""

import numpy as np
import pytest

from clickflow.llm.vector_codes import checksum, reassigned, vector_codes


def plain(rows, parts, entries, rounds, scale):
    """The same codebooks and codes by full comparison in plain Python integers."""
    whole = [[int(np.floor(v * scale)) for v in r] for r in rows]
    step = len(whole[0]) // parts
    out, books = [[0, []] for _ in whole], []
    for p in range(parts):
        cut = [r[p * step:(p + 1) * step] for r in whole]
        book = [list(c) for c in cut[:entries]]
        for turn in range(rounds + 1):
            sums = [[sum((a - b) ** 2 for a, b in zip(c, e)) for e in book] for c in cut]
            near = [s.index(min(s)) for s in sums]
            if turn < rounds:
                for k in range(len(book)):
                    own = [c for c, n in zip(cut, near) if n == k]
                    if own:
                        book[k] = [sum(col) // len(own) for col in zip(*own)]
        for o, s, n in zip(out, sums, near):
            o[0] += min(s)
            o[1].append(n)
        books.append(np.array(book))
    return [(bytes(code), error) for error, code in out], books


@pytest.mark.parametrize("steps, count", [(2, 300), (1000, 300), (1000, 3)])
def test_codes_equal_full_comparison(spark, steps, count):
    # Coarse steps make many ties and equal vectors.
    rows = np.random.default_rng(5).integers(-steps, steps, (count, 8)) / steps
    vectors = [(i, v.tolist(), "kept", "x") for i, v in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [1.0] * 7 + [None]), (903, [1.0] * 7 + [float("nan")]), (904, [1.0] * 7 + [float("inf")]),
           (905, [1.0] * 5), (906, [1e6] * 8)]
    table = spark.createDataFrame(vectors + [(i, v, "odd", "x") for i, v in odd],
                                  "vec_id long, embedding array<double>, label string, code string").repartition(5)
    coded, books = vector_codes(table, keep=["label"], parts=4, entries=6, rounds=3, scale=64)
    want, right = plain(rows, 4, 6, 3, 64)
    got = sorted((r.vec_id, bytes(r.code), r.error, r.label) for r in coded.collect())
    assert got == [(i, code, error, "kept") for i, (code, error) in enumerate(want)]
    assert checksum(books) == checksum(right)


def test_rings_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(1)
    rows, entries = rng.integers(-50, 50, (500, 3)), rng.integers(-50, 50, (16, 3))
    far = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
    for start in (np.zeros(500, int), rng.integers(0, 16, 500)):
        nearest, distance = reassigned(rows, entries, start)
        assert (nearest == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    coded, _ = vector_codes(table)
    assert coded.count() == 0 and coded.columns == ["vec_id", "code", "error"]
