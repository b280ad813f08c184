import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import neighbours
from clickflow.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, queries, count):
    ids = np.array([r[0] for r in rows])
    unit = np.array([r[1] for r in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = (unit @ unit[q]).round(12)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:count]
        out[int(ids[q])] = [(int(ids[i]), scores[i]) for i in order]
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 24))
    points = centres[rng.integers(0, 8, 6000)] + rng.normal(size=(6000, 24)) * 0.6
    points[100:400] = points[100]
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points.astype(np.float32))]
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = exact(rows, range(0, 6000, 50), 5)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert [i for i, _ in got[150]] == [100, 101, 102, 103, 104]
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert all(abs(s - unit[q] @ unit[i]) < 1e-12 for q, found in got.items() for i, s in found)


def test_links_are_those_of_one_walk_per_vector(monkeypatch):
    points = np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32)
    points[50:90] = points[50]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    links = neighbours.build(points)
    monkeypatch.setattr(neighbours, "RUN", 7)
    shorter_runs = neighbours.build(points)
    # Equal vectors are equally close, so which of them are linked may follow rounding.
    different = np.r_[0:50, 90:300]
    assert links.shape == shorter_runs.shape and links.dtype == np.int32
    assert (links[:, different] == shorter_runs[:, different]).mean() > 0.99
    lists = neighbours.link_lists(links)
    assert all(neighbours.search(points, lists, points[i])[0] == i for i in different)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], ""), (50, [0.0, 0.0], ""), (100, None, ""), (150, [float("nan"), 1.0], ""), (1, [1.0, 1.0], ""),
            (200, [1.0, None], ""), (250, [float("inf"), 1.0], ""), (None, [1.0, 0.0], ""), (2, [2.0, 0.0], ""),
            (300, [1.0, 2.0, 3.0], ""), (0, [1.0, 0.0], ""), (3, [], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in got] == [(0, 1, 2, 1.0), (0, 2, 1, 0.707107)]
    assert nearest(table.limit(0), F.lit(True)).collect() == []


def test_queries_are_not_broadcast_to_the_graphs(spark):
    points = np.random.default_rng(4).normal(size=(200, 4))
    found = nearest(spark.createDataFrame([(i, p.tolist(), "") for i, p in enumerate(points)], SCHEMA), F.col("vec_id") % 50 == 0)
    assert len(found.collect()) == 20
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan
