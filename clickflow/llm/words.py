"""Hashes of the words of whole Arrow text columns, computed without a Python loop over words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, or, where ``plain`` is set, a run of ASCII letters,
digits and bytes beyond ASCII; the letters A to Z count as a to z.  Pieces are
parts of a text that leave nothing out: each but the first starts with a space
and a sign that is none, and case counts.  Each byte gets a
random 64-bit value, and a word's hash is the polynomial of its bytes' values,
read off a running sum over the text, then mixed.  Two different words share a
hash with a chance of about 2^-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text hashed at a time; longer texts are cut between words.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = [9, 10, 11, 12, 13, 32]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


WORDS, PLAIN, PIECES = "words", "plain", "pieces"


@lru_cache(maxsize=3)
def _byte_tables(kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Each byte's value, and whether it parts words or, for pieces, may start one after a space."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U64)
    marks = np.zeros(256, bool)
    if kind == PIECES:
        marks[33:] = True
        marks[[127, 0xC2, 0xE1, 0xE2, 0xE3]] = False  # first bytes of white space beyond ASCII
        return values, marks
    values[65:91] = values[97:123]
    marks[_SPACES] = True
    if kind == PLAIN:
        marks[:128] = [not chr(c).isalnum() for c in range(128)]
    return values, marks


def _breaks(data: np.ndarray, kind: str) -> np.ndarray:
    """Where a text may be cut without changing its words or pieces."""
    marks = _byte_tables(kind)[1][data]
    if kind == PIECES:
        marks[:-1] = (data[:-1] == 32) & marks[1:]
        marks[-1:] = False
    return marks


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse modulo 2^64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        out, k = np.ones(size, U64), 1
        while k < size:
            m = min(k, size - k)
            out[k:k + m] = out[:m] * U64(pow(base, k, 1 << 64))
            k += m
        tables.append(out)
    return tables[0], tables[1]


def _hash_bytes(data: np.ndarray, row_starts: np.ndarray, kind: str) -> tuple[np.ndarray, ...]:
    """Word hashes of ``data``, their starts and ends, and for each row start the index of its first word."""
    size = CHUNK + (1 << 16)
    while size < len(data):
        size *= 2
    up, down = _powers(size)
    gap = _breaks(data, kind)
    first = row_starts[row_starts < len(data)]
    if kind == PIECES:
        gap[first] = True
        start = np.flatnonzero(gap)
        end = np.append(start[1:], len(data))
    else:
        opens = np.ones(len(data), bool)
        opens[1:] = gap[:-1]
        opens[first] = True
        closes = np.ones(len(data), bool)
        closes[:-1] = gap[1:] | opens[1:]
        start, end = np.flatnonzero(opens & ~gap), np.flatnonzero(closes & ~gap) + 1
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_byte_tables(kind)[0][data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start]), start, end, np.searchsorted(start, row_starts)


def _long_text(data: np.ndarray, kind: str) -> tuple[np.ndarray, ...]:
    """Word hashes of one long text, their starts and ends, taken in parts cut between words."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data):
            breaks = np.flatnonzero(_breaks(data[end:end + CHUNK], kind))
            if len(breaks):
                end += int(breaks[0])
                break
            end = min(end + CHUNK - 1, len(data)) if end + CHUNK < len(data) else len(data)
        hashes, starts, ends, _ = _hash_bytes(data[at:end], np.zeros(1, np.int64), kind)
        parts.append((hashes, starts + at, ends + at))
        at = end
    return tuple(map(np.concatenate, zip(*parts)))


def _give_back_memory() -> None:
    """Return freed memory to the system; Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def located_words(texts: pa.Array, kind: str = WORDS) -> Iterator[tuple]:
    """Yield (first row, word hashes, bounds, bytes, starts, ends) for runs of rows of a text column.

    ``bounds`` has one entry more than the run has rows: row ``first + i`` has
    the words from ``bounds[i]`` to ``bounds[i + 1]``, each of which stands in the
    bytes from its start to its end.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        piece = data[offsets[row]:offsets[last]]
        if last == row + 1 and len(piece) > CHUNK:
            hashes, starts, ends = _long_text(piece, kind)
            bounds = np.array([0, len(hashes)])
        elif len(piece):
            hashes, starts, ends, bounds = _hash_bytes(piece, offsets[row:last + 1] - offsets[row], kind)
        else:
            hashes, bounds = np.zeros(0, U64), np.zeros(last - row + 1, np.int64)
            starts = ends = bounds[:0]
        yield row, hashes, bounds, piece, starts, ends
        row = last
    _give_back_memory()


def hashed_words(texts: pa.Array, plain: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) as ``located_words`` does."""
    for row, hashes, bounds, *_ in located_words(texts, PLAIN if plain else WORDS):
        yield row, hashes, bounds


class Lookup:
    """Token ids of texts whose words or pieces can be encoded on their own, each different one once.

    Words are found again by hash; all their ids lie in one flat array.  At most
    ``remembered`` words are kept, at about 100 bytes each with working space.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], kind: str, remembered: int):
        self.encode, self.kind, self.remembered = encode, kind, remembered
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.held = np.zeros(1 << 16, "<u4"), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words; ``hashes`` are sorted."""
        found = self.encode(words)
        lengths = np.array([len(f) for f in found])
        new = np.fromiter(chain.from_iterable(found), "<u4", int(lengths.sum()))
        while self.held + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.held:self.held + len(new)] = new
        place = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, place, self.held + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.held += len(new)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, hashes, bounds, data, starts, ends in located_words(texts, self.kind):
            kinds, first, index = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.hashes) + len(kinds) > self.remembered:
                self.forget()
            place = np.searchsorted(self.hashes, kinds)
            new = place == len(self.hashes)
            new[~new] = self.hashes[place[~new]] != kinds[~new]
            if new.any():
                raw = data.tobytes()
                self._learn(kinds[new], [raw[starts[i]:ends[i]].decode() for i in first[new].tolist()])
                place = np.searchsorted(self.hashes, kinds)
            place = place[index]
            lengths = self.lengths[place]
            after = np.cumsum(lengths)
            spread = np.repeat(self.starts[place] - (after - lengths), lengths)
            ids = self.ids[spread + np.arange(len(spread))]
            cuts = np.append(0, after)[bounds]
            yield from (ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))
