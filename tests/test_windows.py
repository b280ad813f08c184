"""Windows, rankings and lateness on small made-up inputs."""

from clickflow.plans import app_events, events, records


def word_events_df(spark, times, words=None):
    words = words or ["w"] * len(times)
    rows = [(i, None, f"{w},1,{t}") for i, (w, t) in enumerate(zip(words, times))]
    return spark.createDataFrame(rows, "arrival_seq long, arrived_at timestamp, line string")


def test_spend_per_user_fixture(spark):
    lines = ["3000,lee,d,7", "12500,kim,a,10.5", "19999,kim,b,0.25", "20000,kim,c,4", "25000,ada,e,1"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "log_seq long, line string")
    got = sorted((r.user_id, r.win_start.timestamp(), r.total) for r in events.spend_per_user_tumbling(df).collect())
    assert got == [("ada", 20.0, 1.0), ("kim", 10.0, 10.75), ("kim", 20.0, 4.0), ("lee", 0.0, 7.0)]


def test_trending_keys_fixture(spark):
    ticks = ["q,2025-03-04 10:00:07"] * 4 + ["r,2025-03-04 10:00:07"] + ["z,2025-03-04 10:00:07"] * 3 + ["r,2025-03-04 10:00:12"] * 3
    rows = list(enumerate(ticks))
    df = spark.createDataFrame(rows, "tick_seq long, line string")
    got = sorted((str(r.win_start), r.key, r.cnt) for r in events.trending_keys(df).collect())
    assert got == [("2025-03-04 10:00:00", "q", 4), ("2025-03-04 10:00:00", "z", 3),
                   ("2025-03-04 10:00:05", "q", 4), ("2025-03-04 10:00:05", "r", 4),
                   ("2025-03-04 10:00:10", "r", 3)]


def test_late_side_output(spark):
    # Windows close 1 ms early: with m = 4999 the window [0, 5000) is closed.
    df = word_events_df(spark, [1000, 2000, 4999, 3000, 5000])
    assert [r.time for r in events.late_word_rows(df).collect()] == [3000]
    df = word_events_df(spark, [1000, 5000, 3000, 7000])
    late = [r.time for r in events.late_word_rows(df).collect()]
    assert late == [3000]
    counts = sorted((r.win_start, r.cnt) for r in events.late_word_counts(df).collect())
    assert counts == [(0, 1), (5000, 2)]


def test_window_early_fire_fixture(spark):
    df = word_events_df(spark, [0, 1000, 6000, 3000, 7000, 4000])
    got = [(r.arrival_seq, r.running_cnt) for r in
           sorted(events.window_early_fire(df).collect(), key=lambda r: r.arrival_seq)]
    assert got == [(0, 1), (1, 2), (2, 1), (3, 3), (4, 2)]


def test_allowed_lateness_fixture(spark):
    df = word_events_df(spark, [1000, 10000, 2000, 14000, 3000])
    status = {r.arrival_seq: r.status for r in events.lateness_classification(df).collect()}
    assert status == {0: "on_time", 1: "on_time", 2: "allowed", 3: "on_time", 4: "dropped"}
    firings = sorted((r.win_start, r.firing, r.n_rows) for r in events.allowed_lateness_firings(df).collect())
    assert firings == [(0, 1, 1), (0, 2, 2), (10000, 1, 2)]


def test_running_avg_fixture(spark):
    rows = [(i, None, k, v) for i, (k, v) in enumerate([(5, 10), (9, -4), (5, 1), (9, 1), (5, 4), (5, 5)])]
    df = spark.createDataFrame(rows, "reading_seq long, arrived_at timestamp, key long, value long")
    got = [r.avg for r in sorted(records.running_avg_per_key(df).collect(), key=lambda r: r.reading_seq)]
    assert got == [10.0, -4.0, 5.5, -1.5, 5.0, 5.0]
    final = {r.key: r.avg for r in records.final_avg_per_key(df).collect()}
    assert final == {5: 5.0, 9: -1.5}


def test_exact_sum_no_overflow(spark):
    big = 4 * 10 ** 18
    rows = [(0, None, 1, big), (1, None, 1, big), (2, None, 1, None)]
    df = spark.createDataFrame(rows, "reading_seq long, arrived_at timestamp, key long, value long")
    assert records.final_avg_per_key(df).first().avg == float(big)


def test_top_products_fixture(spark):
    t = 1_740_960_000_000
    def ev(p, event="browse"):
        return '{"event":"%s","product":{"category":"c","name":"%s"},"time":%d}' % (event, p, t)
    lines = [ev("p1")] * 3 + [ev("p2")] * 2 + [ev("p3"), ev("p4"), ev("p9", "startup"), '{"event":"browse","time":%d}' % t]
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "log_seq long, source_file string, line string")
    got = app_events.top_products(df).collect()
    by_window = {}
    for r in got:
        by_window.setdefault(r.win_start, []).append((r.rnk, r.product, r.cnt))
    assert len(by_window) == 5
    for ranks in by_window.values():
        assert sorted(ranks) == [(1, "p1", 3), (2, "p2", 2), (3, "p3", 1)]


def test_first_two_per_group(spark):
    from clickflow.plans.words import first_two_per_file
    rows = [("n/a.txt", 1, "u"), ("k.txt", 2, "y"), ("n/a.txt", 3, "v"), ("k.txt", 1, "x"), ("n/a.txt", 2, ""),
            ("m.txt", 1, "w"), ("k.txt", 3, "z")]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    got = sorted((r.path, r.line) for r in first_two_per_file(df).collect())
    assert got == [("k.txt", "x"), ("k.txt", "y"), ("m.txt", "w"), ("n/a.txt", ""), ("n/a.txt", "u")]


def test_processing_time_clock_defaults_to_now(spark):
    df = spark.createDataFrame([(0, None, " 5 "), (1, None, "n/a")], "arrival_seq long, arrived_at timestamp, line string")
    out = events.proctime_window_sum(df).collect()
    assert [r.total for r in out] == [5]


def test_duration_units():
    import pytest
    from clickflow.functions.windows import duration_ms
    assert [duration_ms(v) for v in ["5 minutes", "1 minute", "10 seconds", "5 s", "250 ms", "2 hours", "1 day", 7]] == \
        [300_000, 60_000, 10_000, 5_000, 250, 7_200_000, 86_400_000, 7]
    with pytest.raises(ValueError):
        duration_ms("3 fortnights")
