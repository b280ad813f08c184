"""Approximate nearest vectors by cosine, with one small-world graph per shard.

Equal vectors are indexed once, with their smallest ids.  The different ones are
spread by hash over shards of bounded size.  In each shard a hierarchical
navigable small-world graph links every vector to close but differently placed
ones, on thinner and thinner layers; the links are one flat array.  Blocks of
queries walk down every shard's graph, and the shards' best are merged by the
exact cosine in double precision.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

#: Different vectors in a shard and queries in a block, on average.
SHARD, BLOCK = 4096, 1024
#: Links of a vector on the lowest layer, twice those on the others.
LINKS = 24
#: Vectors kept in view while linking and while searching.
BUILD_VIEW, SEARCH_VIEW = 80, 160
#: Vectors whose similarities to a shard's are worked out together while linking.
RUN = 64


def _walk(alike, links, starts, view):
    """The best ``view`` vectors reached from ``starts``: (similarity, number), best first.

    ``alike`` gives the similarities of a list of vectors to the one looked for.
    """
    seen = bytearray(len(links))
    found, ahead = [], []
    for s, i in zip(alike(starts), starts):
        seen[i] = 1
        heappush(found, (s, i))
        heappush(ahead, (-s, i))
    # Once the view is full, only what is better than its worst gets in.
    worst = found[0][0] if len(found) >= view else -np.inf
    while ahead:
        s, i = heappop(ahead)
        if -s < worst:
            break
        near = [j for j in links[i] if not seen[j]]
        if not near:
            continue
        for s, j in zip(alike(near), near):
            seen[j] = 1
            if s > worst:
                if len(found) < view:
                    heappush(found, (s, j))
                else:
                    heapreplace(found, (s, j))
                if len(found) >= view:
                    worst = found[0][0]
                heappush(ahead, (-s, j))
    return sorted(found, reverse=True)


def _spread(vectors, near, sims, most):
    """Up to ``most`` of ``near`` (best first), first those closer to the centre than to one already taken."""
    between = vectors[near] @ vectors[near].T
    closest, taken, left = np.full(len(near), -np.inf), [], []
    for k in range(len(near)):
        if len(taken) == most:
            break
        if sims[k] > closest[k]:
            taken.append(k)
            np.maximum(closest, between[k], out=closest)
        else:
            left.append(k)
    return near[taken + left[:most - len(taken)]]


def build(vectors: np.ndarray) -> np.ndarray:
    """Links (layers, vectors, LINKS) between unit vectors, -1 where there is none; 0 is on all layers.

    Each vector is linked to those that a walk from the top finds.  One matrix product
    gives the similarities for a run of walks, far cheaper than a small one per step.
    """
    rng = np.random.default_rng(len(vectors))
    heights = np.minimum(-np.log(1 - rng.random(len(vectors))) / np.log(LINKS / 2), 5).astype(int)
    heights[0] = heights.max()
    links = [[[] for _ in vectors] for _ in range(heights[0] + 1)]
    for new in range(1, len(vectors)):
        if new % RUN == 1:
            products = vectors[new:new + RUN] @ vectors[:new + RUN].T
        sims = products[(new - 1) % RUN].tolist()
        starts = [0]
        for layer in range(heights[0], -1, -1):
            below = layer <= heights[new]
            found = _walk(lambda near: [sims[i] for i in near], links[layer], starts, BUILD_VIEW if below else 1)
            starts = [i for _, i in found]
            if not below:
                continue
            room = LINKS if layer == 0 else LINKS // 2
            chosen = _spread(vectors, np.array(starts), np.array([s for s, _ in found]), LINKS // 2).tolist()
            links[layer][new] = chosen
            for other in chosen:
                own = links[layer][other]
                own.append(new)
                if len(own) > room:
                    near = np.array(own)
                    near_sims = vectors[near] @ vectors[other]
                    order = np.argsort(-near_sims)
                    links[layer][other] = _spread(vectors, near[order], near_sims[order], room).tolist()
    return np.array([[own + [-1] * (LINKS - len(own)) for own in layer] for layer in links], np.int32)


def link_lists(links: np.ndarray) -> list[list[list[int]]]:
    """The links of ``build`` as lists by layer and vector, for ``search``."""
    return [[[i for i in own if i >= 0] for own in layer.tolist()] for layer in links]


def search(vectors: np.ndarray, links: list[list[list[int]]], query: np.ndarray, view: int = SEARCH_VIEW) -> list[int]:
    """Numbers of the vectors found closest to a unit vector, best first."""
    starts = [0]
    for layer in range(len(links) - 1, -1, -1):
        found = _walk(lambda near: (vectors[near] @ query).tolist(), links[layer], starts, view if layer == 0 else 1)
        starts = [i for _, i in found]
    return starts


def _matrix(column) -> np.ndarray:
    """A list column of equally long lists without nulls as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _index(table: pa.Table) -> pa.Table:
    links = build(_unit(_matrix(table["vector"])).astype(np.float32))
    id_type = table.schema.field("ids").type.value_type
    return pa.table({"size": table["size"][:1], "shard": table["shard"][:1],
                     "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(id_type))),
                     "vectors": pa.array([table["vector"].to_pylist()], pa.list_(pa.list_(pa.float64()))),
                     "layers": pa.array([len(links)], pa.int32()), "links": pa.array([links.tobytes()], pa.binary())})


def _searched(batches, count):
    for batch in batches:
        for i in range(len(batch)):
            rows = _matrix(batch.column("vectors")[i].values)
            unit = _unit(rows)
            small = unit.astype(np.float32)
            ids = batch.column("ids")[i].values
            links = link_lists(np.frombuffer(batch.column("links")[i].as_py(), np.int32).reshape(
                batch.column("layers")[i].as_py(), len(rows), LINKS))
            queries = batch.column("queries")[i].values
            found, scores = [], []
            for query in _unit(_matrix(queries.field("vector"))):
                near = np.array(search(small, links, query.astype(np.float32)))
                exact = unit[near] @ query
                # Vectors as good as the last one stay in, so that ids settle ties.
                limit = np.sort(exact)[-min(count, len(exact))]
                found.append(near[exact >= limit])
                scores.append(exact[exact >= limit])
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [queries.field("id").take(pa.array(owner)), ids.take(pa.array(np.concatenate(found))),
                 pa.array(np.concatenate(scores))], ["query_id", "ids", "score"])


def nearest(vectors: DataFrame, is_query: Column, count: int = 5,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return (query_id, rank, id_col, score): the nearest rows found for each row where ``is_query`` holds.

    A row is no neighbour of its own id; equal scores go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite number take no part,
    nor do rows without an id; vectors of different lengths are not compared.
    """
    x = F.col("vector")
    valid = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks"))
             .where(F.col("id").isNotNull() & F.exists(x, lambda v: v != 0)
                    & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))))
    id_type = valid.schema["id"].dataType.simpleString()
    shards = valid.count() // SHARD + 1
    size = F.size("vector").alias("size")
    first = Window.partitionBy("vector").orderBy("id")
    different = (valid.select("id", "vector").withColumn("place", F.row_number().over(first))
                 .where(F.col("place") <= count + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
                 .select("vector", "ids", size, F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard")))
    graphs = stored(different.groupBy("size", "shard").applyInArrow(
        _index, f"size int, shard int, ids array<array<{id_type}>>, vectors array<array<double>>, layers int, links binary"),
        "graphs")
    asked = valid.where("asks")
    blocks = asked.count() // BLOCK + 1
    queries = stored(asked.select("id", "vector", size).groupBy("size", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"))
                     .agg(F.collect_list(F.struct("id", "vector")).alias("queries")), "queries")
    # Every block meets every graph.  The hint lets tasks read the stored blocks, else Spark may broadcast them or
    # the graphs, through the driver's memory.
    found = (graphs.join(queries.hint("shuffle_replicate_nl"), "size").select("vectors", "ids", "layers", "links", "queries")
             .mapInArrow(lambda b: _searched(b, count + 1), f"query_id {id_type}, ids array<{id_type}>, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id")
            .groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
