"""Groups of spelling variants: words one letter apart, led by the most frequent one.

Words meet in groups that share the first or the last half of their letters: one
inserted, deleted or replaced letter leaves one half as it is.  Each group has a
bit-sliced index: for every position and letter, the set of its words with that
letter there, one bit per word.  Reading a word letter by letter, four such sets
are kept up to date for all words of the group at once: those that agree so far,
and those that agree but for one letter replaced, left out (their letters stand one
place to the left) or put in (one place to the right).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored

#: Runs of Latin letters; only A to Z are put in lower case.
WORD = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of a group that are indexed together.
INDEXED = 1 << 14


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 1) -> DataFrame:
    """One row (id_col, word) for each run of at least ``shortest`` letters in each text; null texts have none."""
    runs = F.regexp_extract_all(F.translate(text_col, _CAPITALS, _CAPITALS.lower()),
                                F.lit(f"{WORD[:-1]}{{{shortest},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


def near_words(indexed: list[str], asking: list[str], length: int, by_start: bool):
    """For each asking word, the set of indexed words one letter away, as bits in the order of ``indexed``.

    All words have ``length`` letters or one more; two of the longer ones are left
    to another group.  If the group is not ``by_start``, words that also share
    their first half are left to the group of that half.
    """
    at = [{} for _ in range(length + 2)]
    shorter = 0
    for i, word in enumerate(indexed):
        bit = 1 << i
        if len(word) == length:
            shorter |= bit
        for place, letter in enumerate(word):
            at[place][letter] = at[place].get(letter, 0) | bit
    everything = (1 << len(indexed)) - 1
    for word in asking:
        same, replaced, left_out, put_in, half = everything, 0, 0, 0, everything if length < 2 else 0
        for place, letter in enumerate(word):
            here = at[place].get(letter, 0)
            if len(word) == length:
                put_in = (put_in | same) & at[place + 1].get(letter, 0)
                replaced = replaced & here | same & ~here
            else:
                left_out = (left_out & at[place - 1].get(letter, 0) if place else 0) | same
            same &= here
            if place == length // 2 - 1:
                half = same
        found = replaced & shorter | (put_in | same) & ~shorter if len(word) == length else left_out & shorter
        yield found if by_start else found & ~half


def _best(batches):
    """Per group and asking word: how many near words it has there, and the most frequent one."""
    for batch in batches:
        out = []
        for group in batch.to_pylist():
            # The most frequent word comes first, of equals the smallest, so the lowest bit is the best.
            indexed = sorted((-w["n"], w["word"]) for w in group["words"] if w["indexed"])
            asking = [w["word"] for w in group["words"] if w["asks"]]
            for word, found in zip(asking, near_words([w for _, w in indexed], asking, group["length"], group["by_start"])):
                if found:
                    less, other = indexed[(found & -found).bit_length() - 1]
                    out.append((word, found.bit_count(), less, other))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())],
                                         ["word", "n_near", "less", "other"])


def near_counts(counts: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """For each of the different words (word, n) with near words: their number and the most frequent one.

    Groups of more than ``indexed`` words are cut into pieces, and every two pieces
    meet in a task of their own.
    """
    size = F.length("word")
    keys = F.flatten(F.transform(F.array(size, size - 1), lambda length: F.array(
        F.struct(length.alias("length"), F.lit(True).alias("by_start"),
                 F.substring("word", F.lit(1), F.floor(length / 2).cast("int")).alias("half")),
        F.struct(length.alias("length"), F.lit(False).alias("by_start"),
                 F.substring("word", (size - length + F.floor(length / 2) + 1).cast("int"), size).alias("half")))))
    entries = counts.select("word", "n", F.inline(keys)).where("length > 0")
    group = ["length", "by_start", "half"]
    sizes = entries.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    pieces = F.ceil(F.col("size") / indexed).cast("int")
    own, others = F.pmod(F.xxhash64("word"), pieces).cast("int"), F.sequence(F.lit(0), pieces - 1)
    meetings = F.flatten(F.transform(others, lambda other: F.filter(F.array(
        F.struct(F.col("own").alias("of"), other.alias("by"), F.lit(True).alias("indexed"), (other == F.col("own")).alias("asks")),
        F.struct(other.alias("of"), F.col("own").alias("by"), F.lit(False).alias("indexed"), F.lit(True).alias("asks"))),
        lambda m: m["indexed"] | (other != F.col("own")))))
    groups = (entries.join(sizes, group).withColumn("own", own).select(*group, "word", "n", F.inline(meetings))
              .groupBy(*group, "of", "by").agg(F.collect_list(F.struct("word", "n", "indexed", "asks")).alias("words")))
    found = groups.select("length", "by_start", "words").mapInArrow(_best, "word string, n_near long, less long, other string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "other")).alias("best"))
            .select("word", "n_near", F.col("best.other").alias("near"), (-F.col("best.less")).alias("near_n")))


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word reached by going from form to form.

    Every step doubles the way that has been followed.  Forms must not form a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if step.where("next IS NOT NULL").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("next", "root").alias("root"))


def variants(occurrences: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Group the words of ``occurrences`` (one row per ``word``) by spelling.

    Words of at least ``shortest`` letters that occur ``least`` times or more are
    kept.  A word's form is its most frequent near word (of equals the first in
    code-point order), if that occurs at least ``times`` as often.  Returns (word,
    form, root, n, n_near, form_n); ``root`` is the word that going from form to form
    ends at.  Null words are left out; an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("forms of less than twice the count could lead in a circle")
    counts = stored(occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= least), "words")
    near = counts.join(near_counts(counts), "word", "left")
    leads = F.col("near_n") >= times * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(leads, F.col("near")).alias("form"), F.when(leads, F.col("near_n")).alias("form_n")), "forms")
    roots = followed(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
