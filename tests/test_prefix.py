"""Blocked running aggregates equal a sequential loop, for any block width."""

import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators.prefix import previous_max, running


def make_rows(n=400, seed=7):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(0, n * 10), n)
    rows = []
    for s in seqs:
        # One hot key with about a third of the rows, a null key, and a tail.
        key = "hot" if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 9)}")
        rows.append((s, key, rnd.randint(-50, 50)))
    return rows


def sequential(rows, exclusive=False):
    out, sums, counts = {}, {}, {}
    best = None
    for s, k, v in sorted(rows):
        if exclusive:
            out[s] = (sums.get(k, 0), counts.get(k, 0), best)
        sums[k] = sums.get(k, 0) + v
        counts[k] = counts.get(k, 0) + 1
        if not exclusive:
            out[s] = (sums[k], counts[k], None)
        best = v if best is None else max(best, v)
    return out


@pytest.mark.parametrize("width,fanout", [(1, 2), (7, 3), (64, 1024), (100_000, 4)])
def test_running_sum_count(spark, width, fanout):
    rows = make_rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = running(df, "seq", ["key"], {"s": ("sum", "v"), "n": ("count", "v")}, block_width=width,
                  fanout=fanout)
    expect = sequential(rows)
    assert {r.seq: (r.s, r.n, None) for r in got.collect()} == expect


@pytest.mark.parametrize("width", [3, 50])
def test_exclusive_and_previous_max(spark, width):
    rows = make_rows(200, seed=3)
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = running(df, "seq", ["key"], {"s": ("sum", "v"), "n": ("count", "v")}, exclusive=True,
                  block_width=width, fanout=2)
    expect = sequential(rows, exclusive=True)
    assert {r.seq: (r.s, r.n) for r in got.collect()} == {k: v[:2] for k, v in expect.items()}
    pm = previous_max(df, "seq", "v", "m", block_width=width, fanout=3)
    assert {r.seq: r.m for r in pm.collect()} == {k: v[2] for k, v in expect.items()}


def test_multi_column_order(spark):
    rows = [(1, 2, "x"), (1, 1, "x"), (2, 1, "x"), (0, 5, "y"), (2, 2, "x")]
    df = spark.createDataFrame(rows, "line_id long, pos int, w string")
    got = running(df, ["line_id", "pos"], ["w"], {"c": ("count", F.lit(1))}, block_width=1)
    assert sorted((r.line_id, r.pos, r.c) for r in got.collect()) == [
        (0, 5, 1), (1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4)]


def test_only_block_totals_are_gathered(spark):
    """Rows are windowed per block; only the small block totals meet in one partition."""
    df = spark.createDataFrame(make_rows(50), "seq long, key string, v long")
    plan = previous_max(df, "seq", "v", "m", block_width=10)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SinglePartition") <= 1
    assert "__b1" in plan and "__b2" in plan
