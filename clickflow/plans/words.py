"""Word counts and token reports over text lines.

The tokenizer variants differ in delimiter, case folding, trimming and which
tokens are dropped; each report names its variant through
``operators.text.explode_tokens`` parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import col_of
from clickflow.operators.joins import flag_membership
from clickflow.operators.prefix import running
from clickflow.operators.ranking import first_n_per_group
from clickflow.operators.text import DROP_BLANK, DROP_EMPTY, DROP_NONE, count_tokens, explode_tokens
from clickflow.session import read_table

# Batch word count: comma, lower-case, trimmed, nothing dropped.
BATCH_RULES = dict(delimiter=",", lower=True, trim=True, drop=DROP_NONE)
# Socket/topic word count: space, lower-case, trimmed, empty tokens dropped.
STREAM_RULES = dict(delimiter=" ", lower=True, trim=True, drop=DROP_EMPTY)
# Store-writing word count: comma, lower-case, trimmed, blank tokens dropped.
STORE_RULES = dict(delimiter=",", lower=True, trim=True, drop=DROP_BLANK)
# Keyed-state word count: space, case kept, trimmed, nothing dropped.
KEYED_RULES = dict(delimiter=" ", lower=False, trim=True, drop=DROP_NONE)


def word_counts(lines: DataFrame, line_col: str = "line", **rules) -> DataFrame:
    """Occurrences per distinct token: word, cnt."""
    rules = rules or BATCH_RULES
    return count_tokens(explode_tokens(lines, line_col, **rules))


def word_count(lines: DataFrame) -> DataFrame:
    """Batch word frequencies (comma, lower-case, trimmed, the empty word kept)."""
    return word_counts(lines, **BATCH_RULES)


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token with its 1-based position, batch rules."""
    return explode_tokens(lines, keep=["line_id"], pos_col="pos", **BATCH_RULES) \
        .select("line_id", "pos", "token")


def distinct_words(lines: DataFrame) -> DataFrame:
    """Distinct raw tokens of comma-separated lines (no case change, no trimming)."""
    tokens = explode_tokens(lines, delimiter=",", lower=False, trim=False, drop=DROP_NONE)
    return tokens.select(F.col("token").alias("word")).distinct()


def present_words(lines: DataFrame) -> DataFrame:
    """Space-separated tokens that are not blank, unchanged, with their original position."""
    return explode_tokens(lines, delimiter=" ", lower=False, trim=False, drop=DROP_BLANK,
                          keep=["line_id"], pos_col="pos").select("line_id", "pos", "token")


def running_word_counts(lines: DataFrame, **running_kwargs) -> DataFrame:
    """Running count per word in (line_id, pos) order, one row per token."""
    tokens = explode_tokens(lines, keep=["line_id"], pos_col="pos", token_col="word", **KEYED_RULES)
    out = running(tokens, ["line_id", "pos"], ["word"], {"running_cnt": ("count", F.lit(1))},
                  **running_kwargs)
    return out.select("line_id", "pos", "word", F.col("running_cnt").cast("bigint").alias("running_cnt"))


def first_two_per_file(lines: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` first lines (smallest line_no) of every file."""
    return first_n_per_group(lines, ["path"], "line_no", n).select("path", "line_no", "line")


def known_words(lines: DataFrame, side_words: DataFrame, side_col: str = "word") -> DataFrame:
    """Batch word counts flagged with membership in a small side list."""
    counts = word_count(lines)
    return flag_membership(counts, "word", side_words.select(col_of(side_col).alias("word")), "known")


def paren_message(word="word", cnt="cnt"):
    """``(word cnt)``: the text published for each count."""
    return F.concat(F.lit("("), col_of(word), F.lit(" "), col_of(cnt).cast("string"), F.lit(")"))


def store_counts(lines: DataFrame) -> DataFrame:
    """Counts written to keyed stores: comma, lower-case, trimmed, blank dropped."""
    return word_counts(lines, **STORE_RULES)


def stream_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of the stream jobs: space, lower-case, trimmed, empty dropped."""
    return word_counts(lines, line_col, **STREAM_RULES)


FORBIDDEN_MARK = "A"


def guarded_word_count(lines: DataFrame, mark: str = FORBIDDEN_MARK) -> DataFrame:
    """Batch word count that fails the job if any line contains ``mark`` (case-sensitive)."""
    line = F.col("line")
    guarded = lines.select(
        F.when(F.instr(line, mark) > 0,
               F.raise_error(F.concat(F.lit(f"forbidden line containing '{mark}': "), line)))
        .otherwise(line).alias("line"))
    return word_counts(guarded, **BATCH_RULES)


# --------------------------------------------------------------------------- jobs over a table folder

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "word_lines")


def word_count_job(spark, data_dir):
    return word_count(_lines(spark, data_dir))


def tokenize_lines_job(spark, data_dir):
    return tokenize_lines(_lines(spark, data_dir))


def distinct_words_job(spark, data_dir):
    return distinct_words(_lines(spark, data_dir))


def present_words_job(spark, data_dir):
    return present_words(_lines(spark, data_dir))


def running_word_counts_job(spark, data_dir):
    return running_word_counts(_lines(spark, data_dir))


def first_two_per_file_job(spark, data_dir):
    return first_two_per_file(_lines(spark, data_dir))


def side_file_lookup_job(spark, data_dir):
    return known_words(_lines(spark, data_dir), read_table(spark, data_dir, "word_count_store"))
