"""Benchmark items inside documents, also with small edits.

An item may differ from its place in a document by a share of its length, its
error budget.  Cut into one piece more than that budget, at least one piece must
stand there unchanged, whatever the edits.  An automaton finds all exact piece
hits in one pass over a text, and Myers' bit-parallel edit distance decides
around each hit.  Case and the kind and amount of white space do not count.  Short
items are found too, where they begin and end with a word; as they also occur by
chance, callers that act on a hit may want to leave them out of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

#: Share of an item's characters that edits may touch.
ERRORS = 0.08
#: Items of fewer characters must begin and end at word boundaries.  Their budget is one edit at most.
SHORT = 20
#: Characters of items searched for in one pass; larger benchmarks take several.
PASS_CHARS = 8_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def distance_within(item: str, text: str, most: int) -> int:
    """Fewest edits between ``item`` and any part of ``text``, or ``most + 1`` if more than ``most``."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    whole, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now, best = whole, 0, len(item), most + 1
    for c in text:
        match = places.get(c, 0)
        same = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(same | up) & whole, up & same
        if rise & last:
            now += 1
        elif fall & last:
            now -= 1
            best = min(best, now)
        rise, fall = rise << 1 & whole, fall << 1 & whole
        up, down = fall | ~((match | down) | rise) & whole, rise & (match | down)
    return best


def _is_boundary(text: str, place: int) -> bool:
    """Whether no word goes on at ``place``; scripts from U+2E80 on are written without spaces."""
    return not all(c.isalnum() and c < "\u2e80" for c in (text[place - 1:place] or " ", text[place:place + 1] or " "))


def short_distance(item: str, text: str, start: int, budget: int) -> int:
    """Edits, 0 or 1, between ``item`` and whole words of ``text`` from about ``start``, or 2 if there are more."""
    best = 2
    for a in range(max(0, start - budget), start + budget + 1):
        for b in range(a + len(item) - budget, min(a + len(item) + budget, len(text)) + 1):
            if a < b and _is_boundary(text, a) and _is_boundary(text, b):
                part = text[a:b]
                same = next((i for i, (c, d) in enumerate(zip(item, part)) if c != d), min(len(item), len(part)))
                if item == part:
                    return 0
                if budget and (item[same + 1:] in (part[same + 1:], part[same:]) or item[same:] == part[same + 1:]):
                    best = 1
    return best


class Items:
    """Items with their error budgets, and an automaton of their pieces."""

    def __init__(self, items: list[tuple[object, str]], errors: float = ERRORS):
        self.items = [(key, text, int(len(text) * errors)) for key, text in items]
        self.automaton = ahocorasick.Automaton()
        pieces = defaultdict(list)
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((number, end))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def found_in(self, text: str) -> dict[object, int]:
        """The items in ``text`` with their fewest edits."""
        best, checked = {}, {}
        for last, places in self.automaton.iter(text) if len(self.automaton) else ():
            for number, end in places:
                key, item, budget = self.items[number]
                start = last + 1 - end
                if len(item) < SHORT:
                    edits = 2 if best.get(key) == 0 else short_distance(item, text, start, budget)
                    if edits <= budget:
                        best[key] = min(edits, best.get(key, edits))
                    continue
                # The last comparison also covers places up to the budget further on.
                if best.get(key) == 0 or number in checked and 0 <= start - checked[number] <= budget:
                    continue
                checked[number] = start
                near = text[max(0, start - budget):start + len(item) + 2 * budget + 1]
                edits = distance_within(item, near, budget)
                if edits <= budget:
                    best[key] = min(edits, best.get(key, edits))
        return best


def in_parts(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[DataFrame]:
    """Cut a benchmark table into parts of about ``PASS_CHARS`` characters, one for each pass over the documents."""
    passes = (items.agg(F.sum(F.length(F.col(text_col).cast("string")))).first()[0] or 0) // PASS_CHARS + 1
    return [items.where(F.pmod(F.xxhash64(id_col), F.lit(passes)) == number) for number in range(passes)]


def each_pass(items: DataFrame, search: Callable[[Benchmark], DataFrame]) -> Iterator[DataFrame]:
    """Yield what ``search`` returns for each part of a benchmark table of any size.

    Only one part at a time is in memory: a result is written before the next part
    is collected.  The last one, often the only one, is left for Spark to compute.
    """
    *before, last = in_parts(items)
    for part in before:
        benchmark = Benchmark(part)
        yield stored(search(benchmark), "benchmark-pass")
        benchmark.close()
    yield search(Benchmark(last))


class Benchmark:
    """Finds the items of a benchmark table that fits in memory; ``each_pass`` takes larger ones."""

    def __init__(self, items: DataFrame, id_col: str = "item_id", text_col: str = "text", errors: float = ERRORS):
        rows = items.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
        self._key = rows.schema["key"].dataType.simpleString()
        self._errors = errors
        kept = sorted(((r.key, plain(r.text)) for r in rows.collect() if r.key is not None and plain(r.text)), key=str)
        self._items = items.sparkSession.sparkContext.broadcast(kept)

    def found_in(self, text: Column | str) -> Column:
        """Array of (item, edits) for a text, empty for a null or empty one."""
        return _finder(self._items, self._errors, self._key)(text)

    def close(self) -> None:
        """Free the items; columns made by ``found_in`` can no longer be computed."""
        self._items.destroy()


def _finder(part, errors, key_type):
    @F.arrow_udf(f"array<struct<item: {key_type}, edits: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items(part.value, errors)
        for texts in batches:
            yield pa.array([sorted(({"item": k, "edits": n} for k, n in items.found_in(plain(t.as_py())).items()),
                                   key=lambda r: str(r["item"])) for t in texts], _type(part.value))
    return find


def _type(items):
    key = pa.array([k for k, _ in items[:1]]).type if items else pa.int64()
    return pa.list_(pa.struct([("item", key), ("edits", pa.int32())]))
