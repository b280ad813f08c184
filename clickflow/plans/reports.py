"""Reports on traffic, members, customers and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.windows import floor_to
from clickflow.operators.parsing import accepted, parse_purchases, positive, traffic_records
from clickflow.operators.prefix import running
from clickflow.operators.ranking import top_n
from clickflow.session import read_table, scratch_path
from clickflow.sinks.tables import replace_external_table

HOUR_MS, DAY_MS = 3_600_000, 86_400_000

# --------------------------------------------------------------------------- traffic


def traffic_monthly_bill(log: DataFrame, interval_ms: int = 300_000) -> DataFrame:
    """Total, peak and billable traffic per domain and UTC month.

    Billable is the greatest interval sum once the top twentieth of all the month's
    intervals, silent ones included, is set aside.  A month has at most 8,928
    intervals of five minutes, so their sums are ranked within one row.
    """
    start = floor_to("time", interval_ms)
    sums = (traffic_records(log).where(positive(F.col("traffic")) & F.col("time").between(0, 253_402_300_799_999))
            .groupBy("domain", start.alias("start")).agg(F.sum("traffic").alias("traffic")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("start") / DAY_MS).cast("int"))
    months = (sums.groupBy("domain", F.trunc(day, "month").alias("month"))
              .agg(F.sum("traffic").alias("total"), F.max("traffic").alias("peak"), F.collect_list("traffic").alias("sums")))
    aside = F.floor(F.day(F.last_day("month")) * (DAY_MS // interval_ms) / 20).cast("int")
    billable = F.coalesce(F.get(F.sort_array("sums", asc=False), aside), F.lit(0.0))
    return months.select("domain", "month", "total", "peak", billable.alias("billable"))


def traffic_forecast(log: DataFrame, days: int = 7) -> DataFrame:
    """Expected traffic of every domain in each hour of the day after the log's last one.

    It is the mean of that hour over the last ``days`` days of the log, hours
    without traffic counting as zero.
    """
    hours = (traffic_records(log).where(positive(F.col("traffic")))
             .groupBy("domain", F.floor(F.col("time") / HOUR_MS).alias("hour"))
             .agg(F.sum(F.when(F.col("traffic") < float("inf"), F.col("traffic"))).alias("traffic")))
    span = hours.agg(F.floor(F.min("hour") / 24).alias("first_day"), F.floor(F.max("hour") / 24).alias("last_day"))
    with_span = hours.crossJoin(F.broadcast(span))  # one row
    age = F.col("last_day") - F.floor(F.col("hour") / 24)
    of_day = [F.sum(F.when((F.pmod("hour", F.lit(24)) == h) & (age < days), F.col("traffic"))) for h in range(24)]
    means = with_span.groupBy("domain", "first_day", "last_day").agg(F.array(*of_day).alias("sums"))
    seen = F.least(F.lit(days), F.col("last_day") - F.col("first_day") + 1)
    return means.select("domain", "last_day", seen.alias("seen"), F.posexplode("sums").alias("h", "sum")).select(
        "domain", (((F.col("last_day") + 1) * 24 + F.col("h")) * HOUR_MS).alias("hour_start"),
        F.coalesce(F.col("sum") / F.col("seen"), F.lit(0.0)).alias("traffic"))


# --------------------------------------------------------------------------- members and customers

def member_name_history(inserts: DataFrame) -> DataFrame:
    """Each name a member has had, with the times from and to which it was valid.

    Re-sent inserts are left out.  The row before and the row after are found as
    running maxima over insert order, which shares out a member of very many rows.
    """
    rows = (inserts.groupBy("member_id", "name", "inserted_at").agg(F.min("insert_seq").alias("seq")))
    before = running(rows.withColumn("row", F.struct("seq", "name")), "seq", ["member_id"],
                     {"before": ("max", "row")}, exclusive=True)
    versions = (before.where(F.col("before").isNull() | ~F.col("before.name").eqNullSafe(F.col("name")))
                .select("member_id", "seq", "name", "inserted_at"))
    numbered = running(versions, "seq", ["member_id"], {"version": ("count", F.lit(1))})
    back = numbered.withColumn("back", -F.col("seq")).withColumn("row", F.struct("back", "inserted_at"))
    after = running(back, "back", ["member_id"], {"after": ("max", "row")}, exclusive=True)
    return after.select("member_id", F.col("version").cast("int").alias("version"), "name",
                        F.col("inserted_at").alias("valid_from"), F.col("after.inserted_at").alias("valid_to"))


def customer_scores(log: DataFrame, grades: int = 5) -> DataFrame:
    """Grades from 1 to ``grades`` for how recently, how often and for how much customers bought.

    A grade rests on the share of customers with a smaller value.  Customers are
    counted per value and the counts added up in order of value, so no task ranks
    them all.
    """
    lines = log.select("line").distinct()
    used = accepted(parse_purchases(lines))
    customers = used.groupBy("user_id").agg(
        F.max("time").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.round(F.sum("money"), 2).alias("spent"))
    total = F.broadcast(customers.agg(F.count(F.lit(1)).alias("customers")))
    graded = customers
    for value, grade in (("last_purchase", "recency"), ("purchases", "frequency"), ("spent", "spend")):
        # Blocks are cut on whole numbers that rise with the value.
        whole = F.floor(F.greatest(F.least(F.col(value) * 100, F.lit(9e18)), F.lit(-9e18))) if value == "spent" \
            else F.col(value)
        counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("whole", whole)
        below = running(counts, ["whole", value], (), {"below": ("sum", "n")}, exclusive=True).crossJoin(total)
        grades_of = below.select(value, (1 + F.floor(F.col("below") * grades / F.col("customers"))).cast("int").alias(grade))
        graded = graded.join(grades_of, value)
    return graded.select("user_id", "last_purchase", "purchases", "spent", "recency", "frequency", "spend")


# --------------------------------------------------------------------------- text files

def file_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each line: runs without commas and white space, in lower case."""
    words = F.split(F.lower("line"), r"[,\p{IsWhite_Space}]+")
    return lines.select("path", *keep, F.explode(words).alias("word")).where("word <> ''")


def file_keywords(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each file that are frequent in it and rare in other files."""
    counts = file_words(lines).groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("in_files"))
    total = F.broadcast(lines.agg(F.count_distinct("path").alias("files")))
    score = F.round(F.col("cnt") * F.log(F.col("files") / F.col("in_files")), 6)
    scored = counts.join(files, "word").crossJoin(total).withColumn("score", score)
    return top_n(scored, ["path"], [F.desc("score"), F.asc("word")], n).select(
        "path", F.col("rnk").cast("int").alias("rnk"), "word", "cnt", "in_files", "score")


def text_search_index(lines: DataFrame, table: str, location: str) -> DataFrame:
    """Write the files and lines of every word as catalog table ``table`` and return it.

    The table is sorted by word over all files, so Parquet's statistics leave one
    small part to read for a word.  ``location`` must be new; the table then shows
    this run's rows only.
    """
    index = (file_words(lines, "line_no").groupBy("word", "path")
             .agg(F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_set("line_no")).alias("line_nos")))
    return replace_external_table(index.repartitionByRange("word", "path").sortWithinPartitions("word", "path"),
                                  table, location)


# --------------------------------------------------------------------------- jobs over a table folder

def traffic_monthly_bill_job(spark, data_dir):
    return traffic_monthly_bill(read_table(spark, data_dir, "traffic_log"))


def traffic_forecast_job(spark, data_dir):
    return traffic_forecast(read_table(spark, data_dir, "traffic_log"))


def member_name_history_job(spark, data_dir):
    return member_name_history(read_table(spark, data_dir, "member_inserts"))


def customer_scores_job(spark, data_dir):
    return customer_scores(read_table(spark, data_dir, "purchase_log"))


def file_keywords_job(spark, data_dir):
    return file_keywords(read_table(spark, data_dir, "word_lines"))


def text_search_index_job(spark, data_dir):
    return text_search_index(read_table(spark, data_dir, "word_lines"), "text_search_index",
                             scratch_path(spark, "text-search-index"))
