"""Corpus jobs over the tables documents, labels, pages, embeddings and benchmark."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (neighbours, ngram_model, personal_data, quality, sharding, shingle_join, token_files,
                           toxicity, vector_codes)
from clickflow.llm.byte_bpe import ByteBpe
from clickflow.llm.decontamination import Benchmark, each_pass
from clickflow.llm.html_text import extracted
from clickflow.llm.samples import in_fold
from clickflow.llm.tables import with_small_batches
from clickflow.session import read_table, scratch_path

SHARDS = 40


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(with_small_batches(spark), data_dir, "documents")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exactly or with few edits: (doc_id, item_id, edits)."""
    docs = _documents(spark, data_dir)

    def leaks(benchmark: Benchmark) -> DataFrame:
        return (docs.select("doc_id", F.explode(benchmark.found_in("text")).alias("hit"))
                .select("doc_id", F.col("hit.item").alias("item_id"), "hit.edits"))
    return reduce(DataFrame.unionByName, each_pass(read_table(spark, data_dir, "benchmark"), leaks))


def _predictions(docs: DataFrame, score, held_out) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    docs, held_out = _documents(spark, data_dir), in_fold(F.col("doc_id"), 3, 1)
    machine = quality.train(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return _predictions(docs, quality.quality(machine, "text"), held_out)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out fifth."""
    docs, held_out = _documents(spark, data_dir), in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return _predictions(docs, toxicity.toxicity(model, "text"), held_out)


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count per document with checksums of its token ids and of the bytes decoded from them."""
    bpe = ByteBpe(spark, _vocabulary("byte_bpe_50k.tiktoken"))
    tokens = _documents(spark, data_dir).select("doc_id", bpe.encode("text").alias("ids"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (read_table(with_small_batches(spark), data_dir, "pages").select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard once there is one more."""
    placed = sharding.place_documents(_documents(spark, data_dir),
                                      sharding.layout(SHARDS), sharding.layout(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and describe each document as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, data_dir), path, _vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of plain forms, and all spans."""
    found = _documents(spark, data_dir).select("doc_id", personal_data.personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return shingle_join.near_duplicates(_documents(spark, data_dir))


def text_log_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from those outside the held-out fifth."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scores = ngram_model.log_probabilities(_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, with the error of all vectors that share its label."""
    coded, codebooks = vector_codes.vector_codes(read_table(spark, data_dir, "embeddings"), keep=["label"])
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.checksum(codebooks)).alias("codebooks_sha256"))
