"""Clean a document corpus and turn it into tokens, stage by stage.

Each stage reads all that the one before it kept, written as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import toxicity
from clickflow.llm.byte_bpe import ByteBpe
from clickflow.llm.decontamination import SHORT, Benchmark, each_pass
from clickflow.llm.personal_data import masked
from clickflow.llm.samples import in_fold
from clickflow.llm.shingle_join import near_duplicates
from clickflow.llm.tables import if_small, stored, with_small_batches
from clickflow.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier gives one half or more."""
    with_small_batches(spark)
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), ~in_fold(F.col("doc_id"), 5, 0))
    return docs.where(toxicity.toxicity(model, "text") < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Different texts that share an id are different documents.  Of rows that share
    both id and text one stays.  Documents without an id stay.
    """
    with_small_batches(spark)
    text_hash = F.xxhash64("text")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("text_hash")))
    groups = stored(near_duplicates(docs.select(row.alias("row"), "text"), "row"), "groups")

    def listed(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows.select(F.col("row.doc_id").alias("__other_id"), F.col("row.text_hash").alias("__other_hash")), name)

    own = (F.col("doc_id") == F.col("__other_id")) & (text_hash == F.col("__other_hash"))
    others = listed(groups.where("row <> component_id").select("row").distinct(), "others")
    kept = docs.join(if_small(others), own, "left_anti")
    repeated = listed(groups.where("row = component_id").groupBy("row").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(if_small(repeated), own, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(if_small(repeated), own, "left_anti").unionByName(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few edits.

    Items of fewer than four words and ``SHORT`` characters, such as the answer
    "yes", stand in clean documents too and do not count.
    """
    with_small_batches(spark)
    text = F.trim("text")
    items = read_table(spark, sf_dir, "benchmark").where((F.length(text) >= SHORT) | (F.size(F.split(text, r"\s+")) >= 4))

    def clean(benchmark: Benchmark) -> DataFrame:
        return docs.where(F.size(benchmark.found_in("text")) == 0)
    # Each pass reads what the one before it kept.
    for docs in each_pass(items, clean):
        pass
    return docs


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    with_small_batches(spark)
    clean = docs.withColumn("text", masked("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, for training."""
    with_small_batches(spark)
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", bpe.encode("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
