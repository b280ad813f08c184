"""Parsers: JSON events, traffic lines, tick times, strict failure."""

import pytest

from clickflow.operators import parsing
from clickflow.operators.parsing import accepted, parse_app_events, rejected
from clickflow.plans import events


def raw(spark, lines, extra=None):
    rows = [(i, f"f{i % 2}.json", l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "log_seq long, source_file string, line string")


def test_app_event_fixture(spark):
    # Made-up event lines: valid, empty object, quoted nu, malformed, null, empty, array.
    lines = ['{"os":"a"}', '{}', '{"nu":"1"}', '{bad', 'null', '', '[{"os":"x"}]', '{"nu":"yes"}']
    parsed = parse_app_events(raw(spark, lines))
    ok = {r.log_seq: r.nu for r in accepted(parsed).collect()}
    assert ok == {0: 0, 1: 0, 2: 1}
    assert sorted(r.log_seq for r in rejected(parsed).collect()) == [3, 4, 5, 6, 7]


def test_startup_filters(spark):
    from clickflow.plans import app_events as A
    lines = ['{"event":"startup","os":"iOS","nu":1,"uid":"u1"}', '{"event":"startup","os":"iOS","nu":1,"uid":"u1"}',
             '{"event":"startup","os":"Android","nu":1}', '{"event":"startup","os":"Android","nu":0}',
             '{"event":"browse","os":"iOS","nu":1}', '{"event":null}', '{"event":"Startup","nu":1}']
    df = raw(spark, lines)
    j6 = sorted((r.os, r.nu, r.cnt) for r in A.launches_by_os_and_newness(df).collect())
    assert j6 == [("Android", 0, 1), ("Android", 1, 1), ("iOS", 1, 2)]
    j7 = sorted((r.os, r.cnt) for r in A.new_user_launches_by_os(df).collect())
    assert j7 == [("Android", 1), ("iOS", 2)]
    j8 = sorted((r.nu, r.cnt) for r in A.launches_by_newness(df).collect())
    assert j8 == [(0, 1), (1, 3)]
    kept = sorted(r.log_seq for r in A.non_startup_events(df).collect())
    assert kept == [4, 5, 6]


def traffic_raw(spark, lines):
    rows = [(i, "logs/access1/a.log", l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "log_seq long, file_name string, line string")


def test_tick_times_strict(spark):
    # Made-up tick lines with invalid times.
    rows = [(0, "A,2025-03-03 00:00:05"), (1, "B,2025-03-03 00:00:61"), (2, "C,2025-02-30 00:00:00"),
            (3, "D,2025-03-03T00:00:00"), (4, "E,2025-03-03 00:00:00 UTC"), (5, "nocomma"), (6, " a ,2025-03-03 00:00:00 ")]
    df = spark.createDataFrame(rows, "tick_seq long, line string")
    got = {r.tick_seq: (r.key, r.ts is not None) for r in events.parse_tick_times(df).collect()}
    assert got == {0: ("A", True), 1: ("B", False), 2: ("C", False), 3: ("D", False), 4: ("E", False),
                   5: (None, False), 6: ("a", True)}


def test_reports_accept_ingested_table(spark, scratch):
    from clickflow.plans import app_events as A
    from clickflow.streaming import ingest
    # Made-up event lines.
    t = 1_740_960_000_000
    lines = ['{"event":"startup","os":"iOS","nu":1,"time":%d}' % t, '{"event":"browse","time":%d,'
             '"product":{"category":"c","name":"p"}}' % t, "{bad"]
    df = raw(spark, lines)
    typed = ingest.ingest_rows(df).where("kind = 'event'")
    assert sorted(A.launches_by_os_and_newness(typed).collect()) == sorted(A.launches_by_os_and_newness(df).collect())
    assert sorted(A.top_products(typed).collect()) == sorted(A.top_products(df).collect())


def test_event_lines_hold_one_object_and_any_time(spark):
    # Made-up event lines, most of them corrupted on purpose.
    lines = ['{"os":"a","time":9999999999999999}', '{"os":"a"} tail', '{"os":"a"} {"os":"b"}', "{'os':'a'}", ' {"os":"b"} ',
             '{"os":"a"},{"os":"b"}']
    raw = spark.createDataFrame(list(enumerate(lines)), "log_seq long, line string")
    events = parsing.app_events(raw)
    assert sorted((r.log_seq, r.os) for r in events.collect()) == [(0, "a"), (4, "b")]
    from clickflow.functions.windows import millis_to_ts
    assert [r[0] for r in events.orderBy("log_seq").select(millis_to_ts("time")).collect()] == [None, None]
