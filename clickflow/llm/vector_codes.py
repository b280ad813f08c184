"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by ball k-means.  The parts now held by an entry form a
ball around it.  Another entry can only be nearer to one of them if it is less
than two radii away, and such neighbours lie on rings: a part at distance r needs
to be compared with the entries up to 2 r away only, and a part in the stable core,
closer than half the way to the first neighbour, with none.  All numbers are
whole, so the outcome equals that of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

#: Vectors with greater components are left out: their squared distances would not fit 64 bits.
LARGEST = 65_536


def part_bounds(length: int, parts: int) -> list[int]:
    """Where the parts of a vector begin and end; all are equally long if ``parts`` divides ``length``."""
    return [length * i // parts for i in range(parts + 1)]


def reassigned(rows: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the lower one of equals) and squared distance of each row, from the entries that hold them now."""
    nearest, best = held.copy(), ((rows - entries[held]) ** 2).sum(axis=1)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    for entry in np.unique(held).tolist():
        ball = np.flatnonzero(held == entry)
        own = 4 * best[ball]
        order = np.argsort(apart[entry], kind="stable")
        neighbours = order[(apart[entry][order] <= own.max()) & (order != entry)]
        by_distance = np.argsort(own, kind="stable")
        ball, own = ball[by_distance], own[by_distance]
        # Parts from here on lie on the neighbour's ring or outside it.
        firsts = np.searchsorted(own, apart[entry][neighbours])
        for other, first in zip(neighbours.tolist(), firsts.tolist()):
            ring = ball[first:]
            distance = ((rows[ring] - entries[other]) ** 2).sum(axis=1)
            closer = (distance < best[ring]) | ((distance == best[ring]) & (other < nearest[ring]))
            nearest[ring[closer]], best[ring[closer]] = other, distance[closer]
    return nearest, best


def _whole(batches, length: int, parts: int, scale: int):
    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
        whole = np.floor(vectors * scale).astype("<i4")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([v.tobytes() for v in whole], pa.binary()),
             pa.array([bytes(parts)] * len(whole), pa.binary()), pa.array(np.zeros(len(whole), np.int64))],
            [*batch.schema.names[:-1], "whole", "code", "error"])


def _matrices(batch, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    whole = np.frombuffer(b"".join(batch.column("whole").to_pylist()), "<i4").reshape(-1, length).astype(np.int64)
    return whole, np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)


def _assigned(batches, codebooks: list[np.ndarray], bounds: list[int]):
    for batch in batches:
        if not len(batch):
            continue
        whole, codes = _matrices(batch, bounds[-1], len(codebooks))
        error = np.zeros(len(whole), np.int64)
        for part, entries in enumerate(codebooks):
            codes[:, part], distance = reassigned(whole[:, bounds[part]:bounds[part + 1]], entries, codes[:, part])
            error += distance
        columns = [pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(error)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], batch.schema.names)


def _summed(batches, parts: int, entries: int, bounds: list[int]):
    """One row per part, entry and place in the part: how many rows the entry holds and their sum there."""
    sums, counts = np.zeros((entries, bounds[-1]), np.int64), np.zeros((entries, parts), np.int64)
    for batch in batches:
        whole, codes = _matrices(batch, bounds[-1], parts)
        for part in range(parts):
            counts[:, part] += np.bincount(codes[:, part], minlength=entries)
            for entry in np.unique(codes[:, part]).tolist():
                columns = slice(bounds[part], bounds[part + 1])
                sums[entry, columns] += whole[codes[:, part] == entry, columns].sum(axis=0)
    place = np.repeat(np.arange(parts), np.diff(bounds))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(entries), bounds[-1])), pa.array(np.tile(np.arange(bounds[-1]), entries)),
         pa.array(counts[:, place].ravel()), pa.array(sums.ravel())], ["entry", "place", "held", "total"])


def vector_codes(vectors: DataFrame, keep=(), parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part and return (id_col, *keep, code, error) and the codebooks.

    ``code`` has one byte per part, ``error`` is the squared distance between the
    vector, in whole steps of 1 / ``scale``, and what its code stands for.  Codebooks start as the
    vectors with the smallest ids.  Vectors that are null, hold a null, a
    non-finite number or one of ``LARGEST`` and more, or differ in length from the
    one with the smallest id take no part.  Rows may share ids.  ``entries`` is 256 at most.
    """
    x = F.col("__vector")
    valid = (vectors.select(F.col(id_col).alias("__id"), *[F.col(c).alias(f"__keep_{i}") for i, c in enumerate(keep)],
                            F.col(vector_col).cast("array<double>").alias("__vector"))
             .where((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < min(LARGEST, LARGEST * 4096 // scale)))))
    first = [r[0] for r in valid.orderBy(F.asc_nulls_last("__id"), x).limit(entries).select(x).collect()]
    length = len(first[0]) if first else parts
    bounds = part_bounds(length, parts)
    start = np.array([np.floor(np.array(v) * scale) for v in first if len(v) == length], np.int64).reshape(-1, length)
    codebooks = [start[:, a:b].copy() for a, b in zip(bounds, bounds[1:])]
    rows = valid.where(F.size(x) == length).withColumnRenamed("__vector", "vector")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    schema = f"{fields}, whole binary, code binary, error long"
    # Each round starts from the last one's codes, which stay with the vectors on the
    # executors; what a lost one held is worked out again from the table.
    state = rows.mapInArrow(lambda b: _whole(b, length, parts, scale), schema)
    for _ in range(rounds):
        last, state = state, _mapped(state, codebooks, bounds, schema).persist(StorageLevel.MEMORY_AND_DISK)
        sums = state.select("whole", "code").mapInArrow(_summer(parts, len(start), bounds), "entry long, place long, held long, total long")
        for row in sums.groupBy("entry", "place").agg(F.sum("held").alias("held"), F.sum("total").alias("total")).collect():
            part = int(np.searchsorted(bounds, row.place, side="right")) - 1
            if row.held:
                codebooks[part][row.entry, row.place - bounds[part]] = row.total // row.held
        last.unpersist()
    out = stored(_mapped(state, codebooks, bounds, schema).drop("whole"), "vector-codes")
    state.unpersist()
    return out.toDF(id_col, *keep, "code", "error"), codebooks


def _mapped(state: DataFrame, codebooks: list[np.ndarray], bounds: list[int], schema: str) -> DataFrame:
    entries = [c.copy() for c in codebooks]
    return state.mapInArrow(lambda batches: _assigned(batches, entries, bounds), schema)


def _summer(parts: int, entries: int, bounds: list[int]):
    return lambda batches: _summed(batches, parts, entries, bounds)


def checksum(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(str(v) for entries in codebooks for v in entries.ravel().tolist()).encode()).hexdigest()
