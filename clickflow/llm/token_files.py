"""Token ids of a corpus as compressed binary segments, written in document order.

Each task takes a range of document ids in order, encodes the texts and cuts the
ids into segments of whole documents.  A segment is one row of a Parquet folder:

* ``part``, ``start``: the task's place in the order, and the ids before it there;
* ``doc_ids``, ``lengths``: its documents and how many ids each has;
* ``symbols``, ``shares``: the frequency table, static and shared by its blocks;
* ``states``, ``words``, ``ends``, ``checks``: per block of 65,536 ids the coder's
  states, its output and the checksum of its ids.

Blocks are coded with a range asymmetric numeral system in 256 interleaved
lanes.  The states and the end of each block's output are checkpoints: a reader
can begin at any block, and here decodes all blocks of a segment at once.
Integers in binary columns are little-endian and unsigned.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.words import U64, WORDS, Lookup

LANES, STEPS = 256, 256
#: A segment ends with the document that fills it.
SEGMENT = 1 << 22
#: Shares of a frequency table add up to 2 to this power.
BITS = 20
LOWEST = 1 << 31
END_ID = 1

SCHEMA = ("part int, start long, doc_ids array<{id}>, lengths array<long>, symbols binary, shares binary, "
          "states binary, words binary, ends binary, checks binary")


def frequency_shares(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to shares of at least 1 that add up to 2^BITS."""
    room = (1 << BITS) - len(counts)
    shares = 1 + (counts * room // counts.sum())
    shares[np.argmax(shares)] += (1 << BITS) - shares.sum()
    return shares.astype(U64)


def compress(ids: np.ndarray) -> dict[str, bytes]:
    """Code one segment's ids; all blocks take each step together."""
    if not len(ids):
        return dict.fromkeys(("symbols", "shares", "states", "words", "ends", "checks"), b"")
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    index = (np.cumsum(counts > 0) - 1)[ids]
    shares = frequency_shares(counts[symbols])
    below = np.cumsum(shares) - shares
    steps = min(STEPS, -(-len(ids) // LANES))
    blocks = -(-len(ids) // (steps * LANES))
    padded = np.full(blocks * steps * LANES, int(np.argmax(shares)))
    padded[:len(ids)] = index
    padded = padded.reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), LOWEST, U64)
    words = np.zeros(padded.shape, np.uint32)
    sent = np.zeros(padded.shape, bool)
    for step in range(steps - 1, -1, -1):
        share, base = shares[padded[:, step]], below[padded[:, step]]
        full = state >= share << U64(63 - BITS)
        sent[:, step] = full
        words[:, step] = state.astype(np.uint32)
        state = np.where(full, state >> U64(32), state)
        state = (state // share << U64(BITS)) + state % share + base
    width = steps * LANES
    return {
        "symbols": symbols.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(), "words": words[sent].astype("<u4").tobytes(),
        "ends": np.cumsum(sent.sum(axis=(1, 2))).astype("<u8").tobytes(),
        "checks": np.array([zlib.crc32(ids[i:i + width].astype("<u4").tobytes())
                            for i in range(0, len(ids), width)], "<u4").tobytes()}


def expand(segment: dict[str, bytes], count: int) -> np.ndarray:
    """The ``count`` ids of a segment; a block that fails its checksum is an error."""
    if not count:
        return np.zeros(0, "<u4")
    shares = np.frombuffer(segment["shares"], "<u4").astype(U64)
    below = np.cumsum(shares) - shares
    slots = np.repeat(np.arange(len(shares)), shares.astype(np.int64))
    state = np.frombuffer(segment["states"], "<u8").reshape(-1, LANES)
    blocks, steps = len(state), min(STEPS, -(-count // LANES))
    words = np.append(np.frombuffer(segment["words"], "<u4"), np.uint32(0)).astype(U64)
    at = np.append(0, np.frombuffer(segment["ends"], "<u8").astype(np.int64)[:-1])
    index = np.empty((blocks, steps, LANES), np.int64)
    for step in range(steps):
        slot = state & U64((1 << BITS) - 1)
        symbol = index[:, step] = slots[slot.astype(np.int64)]
        state = shares[symbol] * (state >> U64(BITS)) + slot - below[symbol]
        empty = state < U64(LOWEST)
        taken = np.cumsum(empty, axis=1)
        place = np.where(empty, at[:, None] + taken - 1, -1)
        state = np.where(empty, state << U64(32) | words[place], state)
        at = at + taken[:, -1]
    ids = np.frombuffer(segment["symbols"], "<u4")[index.reshape(-1)[:count]]
    width = steps * LANES
    for block, check in enumerate(np.frombuffer(segment["checks"], "<u4")):
        if zlib.crc32(ids[block * width:(block + 1) * width].tobytes()) != check:
            raise ValueError(f"block {block} of a token segment is damaged")
    return ids


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> Lookup:
    """Encodes texts by the tokenizers library, each different word once.

    The tokenizer folds case, drops white space and treats what stands between
    two spaces on its own, so a text's ids are those of its words in order.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return Lookup(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)],
                  WORDS, 2_000_000)


def _segments(batches, definition, end_id) -> Iterator[pa.RecordBatch]:
    encode = word_encoder(definition.value)
    end, part, start = np.array([end_id], "<u4"), TaskContext.get().partitionId(), 0
    docs, parts, held = [], [], 0

    def segment(id_type):
        ids = np.concatenate([x for p in parts for x in (p, end)])
        row = {"part": part, "start": start, "doc_ids": docs, "lengths": [len(p) + 1 for p in parts]}
        return pa.RecordBatch.from_pylist([row | compress(ids)], _arrow_schema(id_type))

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
            docs.append(doc_id)
            parts.append(ids)
            held += len(ids) + 1
            if held >= SEGMENT:
                yield segment(batch.schema.field(0).type)
                start += held
                docs, parts, held = [], [], 0
    if docs:
        yield segment(batch.schema.field(0).type)


def _arrow_schema(id_type):
    return pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(id_type)),
                      ("lengths", pa.list_(pa.int64()))]
                     + [(n, pa.binary()) for n in ("symbols", "shares", "states", "words", "ends", "checks")])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write the segments to a new folder.

    Null texts count as empty.  Rows with a null id come first; rows that share
    an id stand next to each other.  Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = SCHEMA.format(id=texts.schema["id"].dataType.simpleString())
    (texts.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(lambda batches: _segments(batches, definition, end_id), schema).write.parquet(path))


def _read_segments(batches):
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            lengths = row.column("lengths")[0].values.to_numpy()
            ids = expand({n: row.column(n)[0].as_py() for n in row.schema.names[4:]}, int(lengths.sum()))
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_ids")[0].values, pa.array(ends - lengths + row.column("start")[0].as_py()),
                 pa.array([ids[e - n:e].tobytes() for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                ["id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Return (id_col, start, ids): ids as in the binary columns, start counted over the whole folder."""
    files = spark.read.parquet(path)
    before = F.coalesce(F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (files.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("held"))
             .select("part", before.alias("before")))
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    return (files.join(parts, "part").withColumn("start", F.col("start") + F.col("before"))
            .select("part", "start", "doc_ids", "lengths", "symbols", "shares", "states", "words", "ends", "checks")
            .mapInArrow(_read_segments, f"id {id_type}, start long, ids binary").withColumnRenamed("id", id_col))
