"""Physical plans: pushdown, pruning, partial aggregation, bounded top-N, no Python in native jobs."""

from clickflow.plans import app_events, words
from clickflow.session import read_table


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_products_plan(spark, data_dir):
    text = formatted(app_events.top_products(read_table(spark, data_dir, "app_event_log")))
    assert "ReadSchema: struct<line:string>" in text
    assert "WindowGroupLimit" in text
    assert "partial_count" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_word_count_partial_aggregation(spark, data_dir):
    text = formatted(words.word_count(read_table(spark, data_dir, "word_lines")))
    assert "partial_count" in text and "Python" not in text
    assert "ReadSchema: struct<line:string>" in text


def test_filters_reach_the_scan(spark, data_dir):
    from pyspark.sql import functions as F
    df = read_table(spark, data_dir, "keyed_readings").where(F.col("key") == 1).select("reading_seq", "value")
    text = formatted(df)
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,1)]" in text
    assert "ReadSchema: struct<reading_seq:bigint,key:bigint,value:bigint>" in text
