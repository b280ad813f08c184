"""Reports on app usage, traffic, members, customers and files: against their SQL, and on edges."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from clickflow.plans import reports, reports_sql, usage, usage_sql

NAMED = [(module, sql, name) for module, sql in ((usage, usage_sql), (reports, reports_sql))
         for name in sorted(n.lower() for n in dir(sql) if n.isupper() and hasattr(module, f"{n.lower()}_job"))]


def text(value):
    if isinstance(value, float):
        return f"{value:.5f}"
    return str(value).removesuffix("+00:00")


@pytest.fixture(scope="module")
def tables(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(data_dir):
        con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{file}')")
    return con


@pytest.mark.parametrize("module, sql, name", NAMED, ids=[name for _, _, name in NAMED])
def test_report_equals_its_sql(spark, data_dir, tables, module, sql, name):
    got = getattr(module, f"{name}_job")(spark, data_dir)
    want = tables.execute(getattr(sql, name.upper()))
    assert got.columns == [c[0] for c in want.description]
    assert sorted(tuple(map(text, r)) for r in got.collect()) == sorted(tuple(map(text, r)) for r in want.fetchall())


def typed(spark, rows, columns):
    """Made-up events in the typed form that ingestion writes."""
    events = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"log_seq long, {columns}")
    missing = [c for c in ("uid", "event", "category", "product", "device", "time", "nu") if c not in events.columns]
    return events.withColumns({c: F.lit(None).cast("string") for c in missing})


def test_half_an_hour_of_silence_continues_a_session(spark):
    half = 1_800_000
    # Session times on both sides of a slot's edge, one device only, out of order.
    rows = [("d", half - 1, "a"), ("d", 2 * half - 1, "b"), ("d", 3 * half, "a"), ("d", 2 * half - 1, None), (None, 5, "a")]
    got = usage.app_sessions(typed(spark, rows, "device string, time long, product string")).collect()
    assert sorted(map(tuple, got)) == [("d", half - 1, 2 * half - 1, 3, 2), ("d", 3 * half, 3 * half, 1, 1)]


def test_funnel_steps_at_one_time_do_not_follow_each_other(spark):
    day = usage.DAY_MS
    rows = [("a", "browse", 10), ("a", "cart", 10), ("b", "browse", 10), ("b", "cart", 11), ("b", "order", 10 + day),
            ("b", "pay", 11 + day), ("c", "cart", 5), ("c", "browse", 6), ("d", "browse", 0), ("d", "cart", day + 1)]
    log = typed(spark, [(*r, "books") for r in rows], "uid string, event string, time long, category string")
    assert {r.step: r.users for r in usage.purchase_funnel(log).collect()} == {1: 4, 2: 1, 3: 1, 4: 0}


def test_products_of_a_busy_user_are_paired_across_runs(spark, monkeypatch):
    monkeypatch.setattr(usage, "PAIRED", 2)
    rows = [("u", p) for p in "abcde"] + [("v", "a"), ("v", "e"), ("v", "e"), (None, "b")]
    got = usage.related_products(typed(spark, rows, "uid string, product string"), 2).collect()
    by_product = {(r["product"], r.rnk): (r.related, r.shared, r.share) for r in got}
    assert len(by_product) == 10
    assert by_product["a", 1] == ("e", 2, 1.0) and by_product["a", 2] == ("b", 1, 0.5) and by_product["e", 2][0] == "b"


def test_tasks_take_parts_of_the_products_where_users_share_pairs():
    # 1,000 users of all 100 products: fewer than 200 tasks put out the same pair.
    assert usage._product_parts(200, 100_000, 1000 * 4950.0, 100) > 1
    # Few users share a pair, or lists outweigh all pairs: lists are not copied.
    assert usage._product_parts(200, 10_000, 45_000.0, 1_000_000) == 1
    assert usage._product_parts(200, 10 ** 12, 50.0 * 10 ** 12, 100) == 1
    assert usage._product_parts(200, 0, 0, 0) == 1


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_related_products_are_the_same_for_any_split_of_the_work(spark, monkeypatch, parts):
    monkeypatch.setattr(usage, "PAIRED", 3)
    monkeypatch.setattr(usage, "_product_parts", lambda *_: parts)
    # Made-up users; "p0" is used by all of them, one uses everything, and rows repeat.
    has = {f"u{i}": {"p0", f"p{i % 5}", f"p{i % 7}"} for i in range(20)} | {"all": {f"p{i}" for i in range(9)}, "": {"", "p1"}}
    rows = [(u, p) for u, products in has.items() for p in sorted(products)] * 2 + [(None, "p1"), ("u1", None)]
    want = {}
    for product in set().union(*has.values()):
        users = [products for products in has.values() if product in products]
        counts = Counter(p for products in users for p in products if p != product)
        for rank, (other, shared) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3], 1):
            want[product, rank] = (other, shared, shared / len(users))
    got = usage.related_products(typed(spark, rows, "uid string, product string")).collect()
    assert {(r["product"], r.rnk): (r.related, r.shared, r.share) for r in got} == want and len(got) == len(want)


def test_forecast_beats_repeating_the_last_day(spark, data_dir):
    from clickflow.session import read_table
    log = read_table(spark, data_dir, "traffic_log")
    from clickflow.operators.parsing import positive, traffic_records
    rows = traffic_records(log).where(positive(F.col("traffic")))
    last = rows.agg(F.max("time")).first()[0] // usage.DAY_MS
    truth, before = [{(r.domain, r.hour): r.t for r in rows.where(F.floor(F.col("time") / usage.DAY_MS) == day).groupBy(
        "domain", F.floor(F.col("time") % usage.DAY_MS / usage.HOUR_MS).alias("hour")).agg(F.sum("traffic").alias("t")).collect()}
        for day in (last, last - 1)]
    early = rows.where(F.col("time") < last * usage.DAY_MS).select("log_seq", "line")
    errors = [0.0, 0.0]
    for r in reports.traffic_forecast(early).collect():
        assert r.hour_start // usage.DAY_MS == last and r.traffic >= 0
        key = (r.domain, r.hour_start % usage.DAY_MS // usage.HOUR_MS)
        errors[0] += (r.traffic - truth.get(key, 0)) ** 2
        errors[1] += (before.get(key, 0) - truth.get(key, 0)) ** 2
    assert errors[0] <= 0.8 * errors[1]


@pytest.mark.parametrize("module, name", [(m, n) for m, _, n in NAMED] + [(reports, "traffic_forecast")])
def test_reports_on_empty_tables(spark, data_dir, scratch, module, name):
    from clickflow.session import read_table
    folder = scratch("empty")
    for table in ("app_event_log", "traffic_log", "word_lines", "member_inserts", "purchase_log"):
        read_table(spark, data_dir, table).limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert getattr(module, f"{name}_job")(spark, folder).count() == 0
