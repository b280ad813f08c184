"""Log-probabilities of whole texts under an n-gram model learned from the same corpus.

Texts are cut into blocks of tokens.  Each block lists its different n-grams
once; their counts over the whole corpus are added up in buckets of the n-grams'
hashes and sent back to the blocks that asked.  From them a block builds the part
of a weighted backoff automaton that its texts can reach: a state is a context
seen in training, an arc leads on by a word that followed it there, and where
there is none a failure arc leads to the next shorter context at a price.  One
walk from left to right then scores a text.

The chance of a word ``w`` after a context ``h`` is (c(hw) + m P(w | shorter h)) /
(c(h) + m), with a strength ``m`` per length; without context it is
(c(w) + 0.5) / (N + 0.5 (V + 1)), where V + 1 leaves room for unknown words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickflow.llm.tables import stored
from clickflow.llm.words import hashed_words, mix

#: How strongly the shorter context counts, in occurrences, for n-grams of two words, three words, and so on.
STRENGTHS = (200.0,)
#: Tokens of a block, and n-grams listed in a bucket, on average.
BLOCK, BUCKET = 1 << 19, 1 << 22
#: Stand for the beginning and the end of a text among the hashes of words.
BEGIN, END = np.uint64(0xB2E6D3C1A5F70911), np.uint64(0x1D0F7E5C3B2A4968)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with equal places of all numbers side by side."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<i8").ravel()


def _blocks(batches, id_type: pa.DataType, length: int, size: int):
    """Cut token sequences into blocks; a part that continues a text starts with the context it needs."""
    parts, held, made = [], 0, TaskContext.get().partitionId() << 32

    def block():
        tokens = np.concatenate([p[-1] for p in parts])
        words, index, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")
        place = np.empty_like(by_count)
        place[by_count] = np.arange(len(words))
        rows, ids, learned, contexts = zip(*[p[:4] for p in parts])
        return pa.RecordBatch.from_arrays(
            [pa.array([made]), pa.array([rows], pa.list_(pa.int64())), pa.array([ids], pa.list_(id_type)),
             pa.array([learned], pa.list_(pa.bool_())),
             pa.array([contexts], pa.list_(pa.int32())), pa.array([[len(p[-1]) for p in parts]], pa.list_(pa.int32())),
             pa.array([len(tokens)], pa.int64()), pa.array([words[by_count].tobytes()], pa.binary()),
             pa.array([_packed(place[index])], pa.binary())],
            ["block", "rows", "ids", "learned", "contexts", "lengths", "n", "words", "tokens"])

    for batch in batches:
        rows, ids, learn = (batch.column(c).to_pylist() for c in ("row", "id", "learn"))
        for first, hashes, bounds in hashed_words(batch.column("text")):
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                whole = np.concatenate([[BEGIN], hashes[a:b], [END]]).astype(np.uint64)
                for start in range(1, len(whole), size):
                    context = min(start, length - 1)
                    parts.append((rows[row], ids[row], learn[row], context, whole[start - context:start + size]))
                    held += len(parts[-1][-1])
                    if held >= size:
                        yield block()
                        parts, held, made = [], 0, made + 1
    if parts:
        yield block()


@dataclass
class Block:
    """Tokens of one block with the part each belongs to and its place there."""
    words: np.ndarray
    tokens: np.ndarray
    starts: np.ndarray
    contexts: np.ndarray
    learned: np.ndarray

    @staticmethod
    def of(row: dict) -> Block:
        lengths = np.array(row["lengths"])
        return Block(np.frombuffer(row["words"], np.uint64), _unpacked(row["tokens"], row["n"]),
                     np.append(0, np.cumsum(lengths)), np.array(row["contexts"]), np.array(row["learned"], bool))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """The value of each token's part."""
        return np.repeat(values, np.diff(self.starts))

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Different n-grams of up to ``length`` words (sorted hashes), how often they count in
        training, and for each length and token the n-gram that ends there, or -1."""
        place = np.arange(len(self.tokens)) - self.spread(self.starts[:-1])
        context, hashes = self.spread(self.contexts), self.words[self.tokens]
        starts_text = (hashes == BEGIN) & (context == 1)
        counted = self.spread(self.learned) & ((place >= context) | starts_text)
        keys, ends = [], []
        last = mix(hashes * _STEP)
        for n in range(1, length + 1):
            if n > 1:
                last = mix(np.append(np.uint64(0), last[:-1]) * _STEP + hashes)
            at = np.flatnonzero(place >= n - 1)
            keys.append((last[at] & ~np.uint64(7)) | np.uint64(n))
            ends.append(at)
        different, index = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(index, counted[np.concatenate(ends)], len(different)).astype(np.int64)
        which, taken = np.full((length, len(self.tokens)), -1), 0
        for n, at in enumerate(ends):
            which[n, at] = index[taken:taken + len(at)]
            taken += len(at)
        return different, counts, which


_BEGIN_KEY = (mix(np.array([BEGIN]) * _STEP)[0] & ~np.uint64(7)) | np.uint64(1)


def _listed(batches, length: int, buckets: int):
    """Each block's different n-grams and their training counts, by bucket."""
    for batch in batches:
        for row in batch.to_pylist():
            keys, counts, _ = Block.of(row).grams(length)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            names, first = np.unique(bucket, return_index=True)
            cuts = np.append(first, len(keys)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([row["block"]] * len(names), pa.int64()),
                 pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([_packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["bucket", "block", "keys", "counts"])


_TOTALS = "bucket long, block long, n long, totals binary, tokens long, kinds long"


def _added(table: pa.Table) -> pa.Table:
    """Counts of a bucket's n-grams over all blocks, sent back to each in the order it listed them."""
    keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    lengths = [len(k) for k in keys]
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(table["counts"].to_pylist(), lengths)])
    different, index = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(different), np.int64)
    np.add.at(totals, index, counts)
    words = totals[(different & np.uint64(7) == 1) & (different != _BEGIN_KEY)]
    cuts = np.append(0, np.cumsum(lengths)).tolist()
    known = totals[index]
    # The last row, of no block, has the bucket's tokens and different words.
    return pa.table({
        "bucket": pa.array([table["bucket"][0].as_py()] * (len(keys) + 1), pa.int64()),
        "block": pa.array(table["block"].to_pylist() + [None], pa.int64()), "n": pa.array(lengths + [0], pa.int64()),
        "totals": pa.array([_packed(known[a:b]) for a, b in zip(cuts, cuts[1:])] + [None], pa.binary()),
        "tokens": pa.array([0] * len(keys) + [int(words.sum())], pa.int64()),
        "kinds": pa.array([0] * len(keys) + [int((words > 0).sum())], pa.int64())})


class Automaton:
    """The part of the model that one block's texts can reach; state 0 is the empty context."""

    def __init__(self, block: Block, which: np.ndarray, totals: np.ndarray, tokens: int, kinds: int, strengths):
        length, size = which.shape
        self.size = len(block.words)
        self.counts = np.where(which >= 0, totals[which], 0)
        self.chances = (np.where(block.words[block.tokens] == BEGIN, 0, self.counts[0]) + 0.5) / (tokens + 0.5 * (kinds + 1))
        # Number of the state for each n-gram that is a context seen in training.
        contexts = np.unique(which[:length - 1][self.counts[:length - 1] > 0])
        number = np.zeros(len(totals) + 1, np.int64)
        number[contexts] = np.arange(1, len(contexts) + 1)
        state = np.where(self.counts > 0, number[which], 0)
        self.shorter, self.price = np.zeros((2, len(contexts) + 1))
        arcs, weights, targets = [], [], []
        chance, origin, before = self.chances, np.zeros(size, np.int64), np.ones(size, bool)
        for n in range(length):
            if n:
                origin = np.append(0, state[n - 1, :-1])
                seen = np.append(0, self.counts[n - 1, :-1])
                chance = (self.counts[n] + strengths[n - 1] * chance) / (seen + strengths[n - 1])
                before = self.counts[n] > 0
            at = np.flatnonzero(before)
            reached = state[min(n, length - 2), at] if length > 1 else np.zeros(len(at), np.int64)
            arcs.append(origin[at] * self.size + block.tokens[at])
            weights.append(np.log10(chance[at]))
            targets.append(reached)
            if n < length - 1:
                self.price[state[n, at]] = np.log10(strengths[n] / (self.counts[n, at] + strengths[n]))
                self.shorter[state[n, at]] = state[n - 1, at] if n else 0
        self.price[0] = 0
        self.shorter = self.shorter.astype(int).tolist()
        self.price = self.price.tolist()
        arcs, first = np.unique(np.concatenate(arcs), return_index=True)
        self.arcs = dict(zip(arcs.tolist(), range(len(arcs))))
        self.weights = np.concatenate(weights)[first].tolist()
        self.targets = np.concatenate(targets)[first].tolist()

    def walk(self, words: list[int], state: int = 0) -> tuple[float, int]:
        """Log-probability of the words read from ``state``, and the state reached."""
        arcs, size, weights, targets, shorter, price = (
            self.arcs.get, self.size, self.weights, self.targets, self.shorter, self.price)
        total = 0.0
        for word in words:
            arc = arcs(state * size + word)
            while arc is None:
                total += price[state]
                state = shorter[state]
                arc = arcs(state * size + word)
            total += weights[arc]
            state = targets[arc]
        return total, state


def _scored(blocks: pa.Table, totals: pa.Table, strengths, tokens: int, kinds: int) -> pa.Table:
    row = blocks.to_pylist()[0]
    block = Block.of(row)
    _, _, which = block.grams(len(strengths) + 1)
    pieces = sorted((r for r in totals.select(["bucket", "n", "totals"]).to_pylist()), key=lambda r: r["bucket"])
    model = Automaton(block, which, np.concatenate([_unpacked(r["totals"], r["n"]) for r in pieces]), tokens, kinds, strengths)
    logs, known, out = np.log10(model.chances), model.counts[0] > 0, []
    for context, a, b in zip(block.contexts.tolist(), block.starts[:-1].tolist(), block.starts[1:].tolist()):
        words, own = block.tokens[a:b].tolist(), a + context
        _, state = model.walk(words[:context])
        out.append((b - own, int(known[own:b].sum()), float(logs[own:b].sum()), model.walk(words[context:], state)[0]))
    return pa.table([blocks["rows"].combine_chunks().flatten(), blocks["ids"].combine_chunks().flatten(),
                     pa.array(block.learned), *map(pa.array, zip(*out))],
                    ["row", "id", "learned", "n_tokens", "n_known", "base_score", "score"])


def log_probabilities(docs: DataFrame, learn: Column, strengths=STRENGTHS, id_col: str = "doc_id",
                      text_col: str = "text", block: int = BLOCK, bucket: int = BUCKET) -> DataFrame:
    """Score every text, learning from the rows where ``learn`` holds.

    Tokens are words in lower case (A to Z) and one end per text.  Returns
    (id_col, learned, n_tokens, n_known, train_tokens, base_score, score), one row
    for each row of ``docs``: ``n_known`` tokens occur in training,
    ``base_score`` uses single words only.  A null text is empty: its one token is
    its end.  Rows that share an id are scored each on its own.
    """
    strengths = tuple(strengths)
    length = len(strengths) + 1
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).cast("string").alias("text"))
    id_type, arrow_type = texts.schema["id"].dataType.simpleString(), to_arrow_type(texts.schema["id"].dataType)
    blocks = stored(texts.mapInArrow(
        lambda batches: _blocks(batches, arrow_type, length, block),
        f"block long, rows array<long>, ids array<{id_type}>, learned array<boolean>, contexts array<int>, "
        "lengths array<int>, n long, words binary, tokens binary"), "token-blocks")
    buckets = (blocks.agg(F.sum("n")).first()[0] or 0) * length // bucket + 1
    listed = blocks.drop("rows", "ids").mapInArrow(lambda batches: _listed(batches, length, buckets),
                                                   "bucket long, block long, keys binary, counts binary")
    totals = stored(listed.groupBy("bucket").applyInArrow(_added, _TOTALS), "ngram-totals")
    tokens, kinds = (int(v or 0) for v in totals.agg(F.sum("tokens"), F.sum("kinds")).first())
    parts = (blocks.groupBy("block").cogroup(totals.where("block IS NOT NULL").groupBy("block"))
             .applyInArrow(lambda b, t: _scored(b, t, strengths, tokens, kinds),
                           f"row long, id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, score double"))
    return (parts.groupBy("row").agg(
        F.first("id").alias(id_col), F.first("learned").alias("learned"), F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row"))
