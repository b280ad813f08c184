"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

Email and IP addresses, card numbers and phone numbers in their plain forms are
found by pattern and check.  A linear-chain conditional random field reads every
word of a text by its shape and its neighbours and adds what is written
differently, such as ``name (at) example dot com`` or a phone number without
country code.  It is trained from a small labelled table; the texts of a batch
are decoded together by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.llm.personal_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive forms: long runs that match nothing are read once.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _emails(text: str) -> Iterable[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) in code points that the fixed patterns find, in order."""
    found = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text)
                  if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# The random field tags words as outside, or as first or later word of an email or phone span.
TAGS = ("", "email", "email+", "phone", "phone+")
# A sign takes the white space after it along, which tells the end of a sentence from a dotted name.
_WORD = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]\s?|[_\d]")
_CUES = frozenset("at dot call phone tel fax mobile telefon téléphone number mail ring text address contact com org "
                  "net page order version id".split())


def _shape(word: str) -> str:
    if word[0] in "0123456789":
        return f"9{min(len(word), 9)}"
    if not word[0].isalpha():
        return word[0] + " " * (len(word) > 1)
    return word.lower() if word.lower() in _CUES else "Xx" if word[0].isupper() else "x"


#: Places around a word, itself at 0, whose shapes are one feature together.
LOOKS = ((0,), (-1,), (1,), (-1, 0), (0, 1), (-2, -1), (1, 2), (-1, 0, 1))
#: Shapes that stand before and after the words of a text.
BEFORE, AFTER = "<<", ">>"


def word_features(words: list[str]) -> list[tuple[tuple, ...]]:
    """For each word the places looked at with the shapes found there."""
    s = [BEFORE, BEFORE, *map(_shape, words), AFTER, AFTER]
    return [tuple((look, *(s[i + k] for k in look)) for look in LOOKS) for i in range(2, len(s) - 2)]


class _Numbers(dict):
    """Numbers of words' shapes; each different word is looked at once."""

    def __init__(self, shapes: dict[str, int]):
        super().__init__()
        self.shapes = shapes

    def __missing__(self, word: str) -> int:
        self[word] = number = self.shapes.get(_shape(word), len(self.shapes))
        return number


class Field:
    """A trained random field: scores of tags by the shapes around a word, and of tag transitions.

    ``shapes`` numbers the shapes of the training table; one more number stands for all others.
    """

    def __init__(self, weights: dict[tuple, np.ndarray], moves: np.ndarray):
        self.moves = moves
        self.shapes = {s: i for i, s in enumerate(sorted({s for _, *shapes in weights for s in shapes} | {BEFORE, AFTER}))}
        size = len(self.shapes) + 1
        self.centre = np.zeros((size, size, size, len(TAGS)))
        self.left, self.right = np.zeros((2, size, size, len(TAGS)))
        for (look, *shapes), weight in weights.items():
            at = dict(zip(look, (self.shapes[s] for s in shapes)))
            if -2 in at:
                self.left[at[-2], at[-1]] += weight
            elif 2 in at:
                self.right[at[1], at[2]] += weight
            else:
                self.centre[tuple(at.get(k, slice(None)) for k in (-1, 0, 1))] += weight

    def tags(self, texts: list[str]) -> list[np.ndarray]:
        """The best tags for the words of each text."""
        numbers = _Numbers(self.shapes)
        before, after = [self.shapes[BEFORE]] * 2, [self.shapes[AFTER]] * 2
        parts = []
        for text in texts:
            parts += [before, np.fromiter((numbers[m[0]] for m in _WORD.finditer(text)), np.int64), after]
        if not parts:
            return []
        s = np.concatenate(parts)
        scores = np.zeros((len(s), len(TAGS)))
        scores[2:-2] = self.centre[s[1:-3], s[2:-2], s[3:-1]]
        scores[2:-2] += self.left[s[:-4], s[1:-3]]
        scores[2:-2] += self.right[s[3:-1], s[4:]]
        lengths = np.array([len(part) for part in parts[1::3]])
        starts = np.cumsum(lengths + 4) - lengths - 2
        best = viterbi(scores, starts, starts + lengths, self.moves)
        return [best[a:a + n] for a, n in zip(starts.tolist(), lengths.tolist())]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def parse_example(line: str) -> tuple[list[str], list[int]]:
    """Words and tags of a line in which ``[kind text]`` marks spans."""
    words, tags = [], []
    for kind, marked, plain in re.findall(r"\[(email|phone) ((?:[^\[\]]|\[at\])*)\]|((?:(?!\[(?:email|phone) ).)+)", line):
        own = _WORD.findall(marked or plain)
        words += own
        first = TAGS.index(kind)
        tags += [first + (i > 0 and first > 0) for i in range(len(own))]
    return words, tags


def train(examples: Iterable[str] = EXAMPLES, steps: int = 150, shrink: float = 0.01) -> Field:
    """Fit the random field to marked lines by gradient steps on their likelihood."""
    parsed = [parse_example(line) for line in examples]
    features = [word_features(words) for words, _ in parsed]
    rows = {f: i for i, f in enumerate(sorted({f for line in features for fs in line for f in fs}))}
    index = [np.array([[rows[f] for f in fs] for fs in line]) for line in features]
    weights, moves = np.zeros((len(rows), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    seen, seen_moves = np.full_like(weights, 1e-3), np.full_like(moves, 1e-3)
    for _ in range(steps):
        slope, slope_moves = shrink * weights, shrink * moves
        for own, (_, tags) in zip(index, parsed):
            scores = weights[own].sum(axis=1)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for i in range(1, len(scores)):
                ahead[i] = scores[i] + _log_sum(ahead[i - 1][:, None] + moves, 0)
            for i in range(len(scores) - 2, -1, -1):
                back[i] = _log_sum(moves + scores[i + 1] + back[i + 1], 1)
            total = _log_sum(ahead[-1], 0)
            wrong = np.exp(ahead + back - total)
            wrong[np.arange(len(tags)), tags] -= 1
            np.add.at(slope, own, wrong[:, None, :])
            pairs = np.exp(ahead[:-1, :, None] + moves + (scores[1:] + back[1:])[:, None, :] - total)
            slope_moves += pairs.sum(axis=0)
            np.add.at(slope_moves, (tags[:-1], tags[1:]), -1)
        seen += slope ** 2
        seen_moves += slope_moves ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
        moves -= 0.3 * slope_moves / np.sqrt(seen_moves)
    return Field({f: weights[i] for f, i in rows.items()}, moves)


def viterbi(scores: np.ndarray, starts: np.ndarray, ends: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tags of the sequences in rows ``starts`` to ``ends`` of ``scores``; 0 in the rows between.

    At least one row stands before and after each sequence.  Their tag is fixed, so
    that all sequences make one chain.  It is cut into pieces that take each step
    together: first for every tag that may come before a piece, and again once the
    tags at the cuts are known.
    """
    size = len(moves)
    width = int(len(scores) ** 0.5) + 1
    count = -(-len(scores) // width)
    chain = np.full((count * width, size), -np.inf)
    chain[:, 0] = 0
    inside = np.zeros(len(scores) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    inside = np.flatnonzero(np.cumsum(inside[:-1]))
    chain[inside] = scores[inside]
    # Steps from and to the fixed rows must not count.
    some = ends > starts
    chain[starts[some]] -= moves[0]
    chain[ends[some] - 1] -= moves[:, 0]
    # Steps first, so that each one reads neighbouring memory.
    chain = np.ascontiguousarray(chain.reshape(count, width, size).swapaxes(0, 1))

    through = moves[:, None, :] + chain[0]
    for step in chain[1:]:
        ways = through[:, :, 0, None] + moves[0]
        for tag in range(1, size):
            np.maximum(ways, through[:, :, tag, None] + moves[tag], out=ways)
        through = ways + step
    through = through.swapaxes(0, 1)
    best, came = np.full(size, -np.inf), np.empty((count, size), np.int64)
    best[0] = 0
    for piece in range(count):
        ways = best[:, None] + through[piece]
        came[piece], best = ways.argmax(axis=0), ways.max(axis=0)
    cuts = np.empty(count + 1, np.int64)
    cuts[-1] = best.argmax()
    for piece in range(count - 1, -1, -1):
        cuts[piece] = came[piece, cuts[piece + 1]]

    back = np.empty((width, count, size), np.int8)
    level = moves[cuts[:-1]] + chain[0]
    for step in range(1, width):
        ways = level[:, :, None] + moves
        back[step] = ways.argmax(axis=1)
        level = ways.max(axis=1) + chain[step]
    tags, pieces = np.empty((width, count), np.int8), np.arange(count)
    tags[-1] = cuts[1:]
    for step in range(width - 1, 0, -1):
        tags[step - 1] = back[step, pieces, tags[step]]
    return tags.T.ravel()[:len(scores)]


_WRITTEN_OUT = re.compile(r"(?:@|\bat\b)\W*[\w-]+(?:\.\w|\W+dot\W+\w)", re.I)

#: No mailbox: a word before "at" that leads to a web page, or after it a page's address or the end of a sentence.
_NO_MAILBOX = re.compile(r"(?:.*\s)?(?:available|found|here|hosted|looked|looking|met|more|published|seen)\s+at\s|"
                   r".*\bat\s+(?:https?:|www\.|(?-i:[a-z]+\.[A-Z][a-z]))", re.I)


def _plausible(kind: str, text: str) -> bool:
    if kind == "phone":
        return 7 <= sum("0" <= c <= "9" for c in text) <= 15
    return bool(_WRITTEN_OUT.search(text)) and not _NO_MAILBOX.match(text)


def field_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """Spans that the random field finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    for text, tags, spans in zip(texts, field.tags(texts), found):
        firsts = np.flatnonzero((tags == 1) | (tags == 3)).tolist()
        words = [m.span() for m in _WORD.finditer(text)] if firsts else []
        for first in firsts:
            last = first
            while last + 1 < len(tags) and tags[last + 1] == tags[first] + 1:
                last += 1
            start, kind = words[first][0], TAGS[tags[first]]
            end = start + len(text[start:words[last][1]].rstrip())
            if _plausible(kind, text[start:end]):
                spans.append((start, end, kind))
    return found


@lru_cache(maxsize=1)
def default_field() -> Field:
    """The field trained from the table that comes with this package."""
    return train()


SPANS = "array<struct<start: int, end: int, kind: string, plain: boolean>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("plain", pa.bool_())]))


def all_spans(column: pa.Array, field: Field) -> Iterable[tuple[str, list[tuple]]]:
    """Yield each text, a null one as empty, with its spans (start, end, kind, plain) in order."""
    for at in range(0, len(column), 500):
        texts = [t or "" for t in column[at:at + 500].to_pylist()]
        for text, more in zip(texts, field_spans(texts, field)):
            plain = plain_spans(text)
            spans = [(*s, True) for s in plain]
            spans += [(*s, False) for s in more if not any(s[0] < b and a < s[1] for a, b, _ in plain)]
            yield text, sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(text: Column | str, field: Field | None = None) -> Column:
    """All spans of a text in order, ``plain`` for those of the fixed patterns.

    Ends are exclusive and count code points.  A span of the random field that
    touches a plain one is left out.  Null and empty texts have no spans.
    """
    field = field or default_field()

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind", "plain"), s)) for s in spans]
                         for _, spans in all_spans(column, field)], _SPANS)
    return find(text)


def masked(text: Column | str, field: Field | None = None) -> Column:
    """The text with its personal data replaced by the kind in angle brackets.

    Of overlapping spans the first gives the kind for all.  A null text stays null.
    """
    field = field or default_field()

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        out = []
        for text, spans in all_spans(column, field):
            parts, done = [], 0
            for start, end, kind, _ in spans:
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]))
        return pa.array(out, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))
    return mask(text)
