"""Byte-level BPE: texts to token ids and back, from a table of ranks.

A text is cut by the split pattern, and each piece is merged on its own.  A
segment tree over the piece's byte positions holds, at each position that still
starts a token, the rank of merging that token with its right neighbour; the
root is the leftmost of the lowest ranks.  A merge changes the pairs of the live
neighbours only, so it costs a few point updates of logarithmic length, also in
pieces of many thousand bytes.  Short pieces are merged many at a time, one merge
in each, with their trees side by side in one array.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.words import PIECES, Lookup

#: Split pattern of the rank files: contractions, then runs of letters, digits, signs and spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 62
#: Bytes of a piece that is merged together with others, and how many are at a time.
TOGETHER, ROWS = 64, 1 << 13


class Pairs:
    """For every two tokens that make up a third, the third's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array([-1, *sorted(found)], np.int64)
        self.ranks = np.array([_NEVER, *(found[k] for k in self.keys[1:].tolist())], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each two tokens, or ``_NEVER``."""
        keys = left << 32 | right
        place = np.searchsorted(self.keys, keys, side="right") - 1
        return np.where(self.keys[place] == keys, self.ranks[place], _NEVER)


def merged_together(pieces: list[bytes], width: int, singles: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces of 2 to ``width`` bytes, a power of two, one after another, and how many each has.

    ``singles`` has the rank of each byte.  All trees take one merge per turn.
    """
    count, shift = len(pieces), width.bit_length() - 1
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    live = np.arange(width) < lengths[:, None]
    tokens = np.zeros((count, width + 1), np.int64)
    tokens[:, :width][live] = singles[np.frombuffer(b"".join(pieces), np.uint8)]

    def leaf(at, rank):
        return np.where(rank == _NEVER, _NEVER, rank << shift | at)

    tree = np.full((count, 2 * width), _NEVER)
    row, at = np.nonzero(live[:, 1:])
    tree[row, width + at] = leaf(at, pairs(tokens[row, at], tokens[row, at + 1]))
    level = width
    while level > 1:
        np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
        level //= 2
    after = np.tile(np.arange(1, width + 2), (count, 1))
    before = np.tile(np.arange(-1, width), (count, 1))
    row = np.flatnonzero(tree[:, 1] < _NEVER)
    while len(row):
        best = tree[row, 1]
        at = best & (width - 1)
        gone = after[row, at]
        end = after[row, gone]
        tokens[row, at], live[row, gone], after[row, at], before[row, end] = best >> shift, False, end, at
        left = before[row, at]
        first, last = left < 0, end >= lengths[row]
        right_rank = np.where(last, _NEVER, pairs(tokens[row, at], tokens[row, end]))
        left_rank = pairs(tokens[row, left], tokens[row, at])
        # The first token has no left neighbour; its own place is set once more instead.
        left_leaf = np.where(first, leaf(at, right_rank), leaf(left, left_rank))
        places = width + np.stack([gone, at, np.where(first, at, left)])
        tree[row, places] = np.stack([np.full(len(row), _NEVER), leaf(at, right_rank), left_leaf])
        for _ in range(shift):
            places >>= 1
            tree[row, places] = np.minimum(tree[row, 2 * places], tree[row, 2 * places + 1])
        row = row[tree[row, 1] < _NEVER]
    return tokens[:, :width][live], live.sum(axis=1)


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the lowest-ranked pair merges first, the leftmost of equals."""
    n, rank = len(piece), ranks.get
    width = 1 << (n - 1).bit_length() if n > 1 else 1
    tree = [_NEVER] * (2 * width)
    for i in range(n - 1):
        pair = rank(piece[i:i + 2])
        if pair is not None:
            tree[width + i] = pair * width + i
    for i in range(width - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right

    def put(at, value):
        at += width
        tree[at] = value
        at >>= 1
        while at:
            left, right = tree[2 * at], tree[2 * at + 1]
            best = left if left < right else right
            if tree[at] == best:
                return
            tree[at] = best
            at >>= 1

    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    while tree[1] < _NEVER:
        at = tree[1] & (width - 1)
        gone = after[at]
        end = after[at] = after[gone]
        before[end] = at
        if gone < n - 1:
            put(gone, _NEVER)
        pair = rank(piece[at:after[end]]) if end < n else None
        put(at, _NEVER if pair is None else pair * width + at)
        if at:
            left = before[at]
            pair = rank(piece[left:end])
            put(left, _NEVER if pair is None else pair * width + left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Codec:
    """Ranks and split pattern of one vocabulary, with the ids of the text pieces met so far."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        # A space before a sign that is none always starts a match of the split
        # pattern, so the text between two such places can be encoded on its own.
        self.encode = Lookup(self.encode_pieces, PIECES, 700_000)
        self.singles = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        self.pairs = Pairs(self.ranks)

    def encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, whose matches of the split pattern are merged together by length."""
        matches = [[match.encode() for match in self.split(text)] for text in texts]
        known = {match: self.ranks.get(match) for row in matches for match in row}
        by_width = {}
        for match, rank in known.items():
            if rank is not None:
                known[match] = [rank]
            elif len(match) > TOGETHER:
                known[match] = merged(match, self.ranks)
            else:
                by_width.setdefault(1 << (len(match) - 1).bit_length(), []).append(match)
        for width, alike in by_width.items():
            for start in range(0, len(alike), ROWS):
                part = alike[start:start + ROWS]
                ids, counts = merged_together(part, width, self.singles, self.pairs)
                ids, ends = ids.tolist(), np.cumsum(counts).tolist()
                known.update((match, ids[a:b]) for match, a, b in zip(part, [0, *ends], ends))
        return [known[row[0]] if len(row) == 1 else [i for match in row for i in known[match]] for row in matches]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> Codec:
    """The codec of a rank file, kept while the Python worker lives."""
    return Codec(rank_file, pattern)


class ByteBpe:
    """Column functions for one rank file; the file reaches the executors as a broadcast.

    ``pattern`` must start a new match at every space before a sign that is none.
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = PATTERN):
        with open(rank_path, "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Array of token ids; null and empty texts give an empty array."""
        return _encoder(self._file, self._pattern)(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for; a null array gives none, an unknown id an error."""
        return _decoder(self._file, self._pattern)(ids)


def _encoder(file, pattern) -> Callable:
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = codec(file.value, pattern)
        for texts in batches:
            rows = [ids.astype(np.int32) for ids in known.encode(texts)]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))
    return encode


def _decoder(file, pattern) -> Callable:
    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = codec(file.value, pattern)
        for ids in batches:
            yield pa.array([known.decode(row.values.to_pylist() if row.is_valid else []) for row in ids], pa.binary())
    return decode
