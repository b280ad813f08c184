"""Jobs whose point is a source or a sink: tables, text files, counters, UDFs,
per-partition enrichment and keyed stores.  Each writes into a fresh folder
under the shared root and returns what it reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.udfs import register_random_suffix
from clickflow.operators.parsing import accepted, parse_traffic
from clickflow.operators.enrich import line_stats
from clickflow.plans.traffic import SQL_SUM_BY_DOMAIN
from clickflow.plans.words import store_counts
from clickflow.session import read_table, scratch_path, written
from clickflow.sinks.files import newest_version, write_counting_rows, write_csv_snapshot, write_text_files
from clickflow.sinks.keyvalue import as_pairs, write_kv
from clickflow.sinks.tables import register_external_table, replace_external_table
from clickflow.sources.files import register_csv_table

# --------------------------------------------------------------------------- tables


def member_table_bulk_load(inserts: DataFrame, table: str, location: str) -> DataFrame:
    """Drop, create and bulk-load the member table, then read it back."""
    rows = inserts.select("member_id", "name", "inserted_at", "insert_seq")
    return replace_external_table(rows, table, location)


def member_table_bulk_load_job(spark, data_dir):
    return member_table_bulk_load(read_table(spark, data_dir, "member_inserts"), "member_table",
                                  scratch_path(spark, "member_table"))


def external_table_scan_job(spark, data_dir):
    """Scan the word-count store through the catalog as an external table."""
    table = register_external_table(spark, "word_count_store_ext",
                                    f"{data_dir.rstrip('/')}/word_count_store.parquet")
    return table.select("word", "count")


# --------------------------------------------------------------------------- text files

def parallel_text_sink(lines: DataFrame, folder: str, num_files: int = 2) -> DataFrame:
    """Write lines as ``num_files`` parallel files and read them back; a later run replaces them."""
    write_text_files(lines, folder, num_files)
    spark = lines.sparkSession
    return spark.read.text(newest_version(spark, folder)).select(F.col("value").alias("line"))


def parallel_text_sink_job(spark, data_dir):
    return parallel_text_sink(read_table(spark, data_dir, "word_lines"), scratch_path(spark, "text_sink"))


def count_rows_in_flight(lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines unchanged; return the counters observed during the write."""
    counters = write_counting_rows(lines, folder)
    return lines.sparkSession.createDataFrame(
        [(int(counters["rows_written"]), int(counters["blank_lines"]))],
        "rows_written bigint, blank_lines bigint")


def count_rows_in_flight_job(spark, data_dir):
    return count_rows_in_flight(read_table(spark, data_dir, "word_lines"), scratch_path(spark, "counted"))


# --------------------------------------------------------------------------- CSV table report

def traffic_csv_table_report(spark, csv_path: str, out_path: str) -> DataFrame:
    """Declare the CSV files as table ``traffic_csv``, total traffic per domain in SQL
    and write the result as a CSV snapshot; return it read back.

    Lines are parsed like those of the traffic log: quotes are ordinary signs and
    lines that do not parse are left out.
    """
    lines = spark.read.text(csv_path).withColumnRenamed("value", "line")
    (accepted(parse_traffic(lines)).select(F.col("time").alias("timestamp"), "domain", "traffic")
     .createOrReplaceTempView("traffic_csv"))
    write_csv_snapshot(spark.sql(SQL_SUM_BY_DOMAIN.format(view="traffic_csv")), out_path)
    return register_csv_table(spark, "traffic_report_csv", newest_version(spark, out_path), "domain STRING, traffics DOUBLE",
                              extra_options={"nullValue": "\\N", "emptyValue": ""})


# --------------------------------------------------------------------------- UDF and per-partition

def random_suffix_udf(store: DataFrame, seed: int | None = None) -> DataFrame:
    spark = store.sparkSession
    fn = register_random_suffix(spark, "random_suffix", seed)
    store.select("word").createOrReplaceTempView("suffix_input")
    return spark.sql(f"SELECT word, {fn}(word) AS tagged FROM suffix_input")


def random_suffix_udf_job(spark, data_dir):
    return random_suffix_udf(read_table(spark, data_dir, "word_count_store"))


def map_partitions_enrich_job(spark, data_dir):
    return line_stats(read_table(spark, data_dir, "word_lines"))


# --------------------------------------------------------------------------- keyed stores

def word_count_upsert(lines: DataFrame, store: DataFrame, location: str) -> DataFrame:
    """Write the store as it is after fresh counts replaced those of the same words, and return it.

    The counts are whole values, so merging them again changes nothing.  ``location``
    must be new: readers see the old store or the whole new one.
    """
    counts = written(store_counts(lines).select("word", F.col("cnt").alias("count")), "fresh-counts")
    others = store.select("word", F.col("count").cast("bigint").alias("count")).join(counts, "word", "left_anti")
    others.unionByName(counts).write.parquet(location)
    return lines.sparkSession.read.schema(counts.schema).parquet(location)


def word_count_upsert_job(spark, data_dir):
    return word_count_upsert(read_table(spark, data_dir, "word_lines"), read_table(spark, data_dir, "word_count_store"),
                             scratch_path(spark, "word_store"))


HASH_NAME = "word_counts"


def word_count_pairs(lines: DataFrame, client_factory=None, hash_name: str | None = None) -> DataFrame:
    """Word counts as a key-value store holds them; with ``client_factory`` they are also written to a server."""
    pairs = written(as_pairs(store_counts(lines), "word", "cnt"), "word-count-pairs")
    if client_factory:
        write_kv(pairs, client_factory, hash_name)
    return pairs


def word_count_kv_set_job(spark, data_dir):
    return word_count_pairs(read_table(spark, data_dir, "word_lines"))


def word_count_kv_hash_job(spark, data_dir):
    pairs = word_count_pairs(read_table(spark, data_dir, "word_lines"), hash_name=HASH_NAME)
    return pairs.select(F.lit(HASH_NAME).alias("hash_name"), F.col("key").alias("field"), "value")
