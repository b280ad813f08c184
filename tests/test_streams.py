"""Streams give the results of their batch rules, whatever the files, their order, stops and restarts."""

import os
import random
import subprocess
import sys
import threading
import time
from unittest.mock import Mock

import pyspark
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row
from pyspark.sql import functions as F

from clickflow.plans import app_events, events, records, words
from clickflow.plans import streams as S
from clickflow.sources.streams import parquet_stream, table_stream, text_stream
from clickflow.streaming import ingest, jobs
from clickflow.streaming.unpaid_orders import UnpaidOrders, order_changes, unpaid


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def add_files(df, folder, parts, seed=1):
    """Write ``df`` in ``parts`` files whose rows and order have nothing to do with its own."""
    pieces = df.collect()
    random.Random(seed).shuffle(pieces)
    for i in range(parts):
        df.sparkSession.createDataFrame(pieces[i::parts], df.schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)
    return folder


def streamed(df, folder):
    return parquet_stream(df.sparkSession, folder, df.schema, max_files_per_trigger=2)


CASES = [
    ("tick_lines", "tick_seq", events.trending_keys_watermarked),
    ("word_events", "arrival_seq", events.late_word_counts),
    ("word_events", "arrival_seq", events.late_word_rows),
    ("word_events", "arrival_seq", events.allowed_lateness_firings),
    ("keyed_readings", "reading_seq", records.running_avg_per_key),
    ("word_lines", "line_id", words.running_word_counts),
]


@pytest.mark.parametrize("table, seq, rule", CASES, ids=[c[2].__name__ for c in CASES])
def test_landed_streams_equal_the_batch_rule_over_shuffled_files(spark, scratch, data_dir, table, seq, rule):
    whole = spark.read.parquet(f"{data_dir}/{table}.parquet").orderBy(seq).limit(600)
    folder, root = scratch("in"), scratch("out")
    add_files(whole.where(F.col(seq) % 2 == 0), folder, 6)
    jobs.landed(streamed(whole, folder), root, rule)
    add_files(whole.where(F.col(seq) % 2 == 1), folder, 6)  # arrives after a stop
    assert rows_of(jobs.landed(streamed(whole, folder), root, rule)) == rows_of(rule(whole))


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/app_event_log.parquet").orderBy("log_seq").limit(800).cache()


def test_event_streams_equal_batch_over_shuffled_files(spark, scratch, log):
    folder, roots = scratch("in"), [scratch("out") for _ in range(3)]
    for part in (0, 1):
        add_files(log.where(F.col("log_seq") % 2 == part), folder, 6)
        top = S.top_products_stream(streamed(log, folder), roots[0])
        profiles = S.user_profiles_stream(streamed(log, folder), roots[1])
        orders = unpaid(jobs.to_table(order_changes(streamed(log, folder)), roots[2]))
    assert rows_of(top) == rows_of(app_events.top_products_watermarked(log))
    used = app_events.app_events(log).where("uid IS NOT NULL AND time IS NOT NULL")
    users = {}
    for e in sorted(used.collect(), key=lambda e: (e.time, e.log_seq)):
        first, _, n, launches = users.get(e.uid, (e.time, 0, 0, 0))[:4]
        users[e.uid] = (first, e.time, n + 1, launches + (e.event == "startup"), e.os, e.version, e.province, e.city)
    assert {r.uid: tuple(r)[1:] for r in profiles.collect()} == users
    sold = [(e.event, e.uid, e["product"], e.time) for e in used.collect() if e["product"]]
    paid = {}
    for event, uid, product, at in sold:
        if event == "pay":
            paid.setdefault((uid, product), []).append(at)
    assert set(map(tuple, orders.collect())) == {
        (uid, product, at) for event, uid, product, at in sold
        if event == "order" and not any(at <= p <= at + 900_000 for p in paid.get((uid, product), []))}


# Made-up orders and payments.
def order_lines(spark, rows):
    lines = [(i, '{"event":"%s","uid":"%s","product":{"name":"lamp"},"time":%d}' % r) for i, r in enumerate(rows)]
    return spark.createDataFrame(lines, "log_seq long, line string")


def test_orders_alert_by_timer_and_late_payments_withdraw(spark, scratch):
    folder, root, minute = scratch("in"), scratch("out"), 60_000

    def run(rows):
        lines = order_lines(spark, rows)
        add_files(lines, folder, 1)
        changes = jobs.to_table(order_changes(streamed(lines, folder)), root)
        return sorted((r.uid, r.state) for r in changes.collect()), sorted(r.uid for r in unpaid(changes).collect())

    assert run([("order", "a", 10 * minute), ("order", "b", 12 * minute)]) == ([("a", 0), ("b", 0)], ["a", "b"])
    # Someone else's event moves time on, past the end of a's time to pay but not b's.
    assert run([("order", "c", 26 * minute)]) == ([("a", 0), ("a", 1), ("b", 0), ("c", 0)], ["a", "b", "c"])
    # Both payments were made in time; a's comes after the alert.
    assert run([("pay", "a", 25 * minute), ("pay", "b", 12 * minute), ("pay", "c", 42 * minute)])[1] == ["c"]
    assert run([("order", "a", 10 * minute)])[1] == ["c"]


def test_orders_write_state_and_timers_only_when_needed():
    state, known = {}, Mock()
    known.exists.side_effect = lambda: "known" in state
    known.get.side_effect = lambda: state.get("known")
    known.update.side_effect = lambda value: state.update(known=value)
    processor = UnpaidOrders(within_ms=100, keep_ms=10_000)
    processor.init(handle := Mock(getValueState=lambda *_: known))

    def send(*rows, now=0):  # made-up orders and payments
        rows = [Row(event=event, time=time) for event, time in rows]
        return [(r.order_time, r.state) for r in processor.handleInputRows(
            ("u", "lamp", 0), iter(rows), Mock(getCurrentWatermarkInMs=lambda: now))]

    def fire(at):
        return [(r.order_time, r.state) for r in processor.handleExpiredTimer(
            ("u", "lamp", 0), Mock(getCurrentWatermarkInMs=lambda: at), Mock(getExpiryTimeInMs=lambda: at))]

    timers = handle.registerTimer
    # The order at 50 is paid when it arrives and needs no timer.
    assert send(("order", 10), ("order", 50), ("order", 10), ("pay", 120)) == [(10, 0)]
    assert sorted(c.args[0] for c in timers.call_args_list) == [111, 10_000] and known.update.call_count == 1
    assert fire(111) == [(10, 1)]
    assert send(("order", 10), ("pay", 120), now=200) == [] and known.update.call_count == 1
    assert send(("order", 11), now=200) == [(11, 1)] and timers.call_count == 2  # too late for a timer
    assert send(("pay", 110), now=200) == [(10, 2), (11, 2)]
    assert fire(111) == [] and send(("order", 10), now=200) == []


def test_orders_need_no_settings_for_their_state(spark, scratch):
    lines = order_lines(spark, [("order", "a", 1_000_000), ("order", "b", 1_000_000), ("pay", "b", 1_060_000)])
    before = spark.conf.get(jobs.STATE_STORE)
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"  # Spark's default
    spark.conf.set(jobs.STATE_STORE, own)
    try:
        changes = jobs.to_table(order_changes(streamed(lines, add_files(lines, scratch("in"), 1))), scratch("out"))
        assert [r.uid for r in unpaid(changes).collect()] == ["a"] and spark.conf.get(jobs.STATE_STORE) == own
    finally:
        spark.conf.set(jobs.STATE_STORE, before)


def test_order_processor_loads_where_the_library_is_not_installed(tmp_path):
    env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(pyspark.__file__))}
    load = "import pickle, sys; print(pickle.load(sys.stdin.buffer).within_ms)"
    done = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(UnpaidOrders(7, 8)), cwd=tmp_path, env=env,
                          capture_output=True, check=True)
    assert done.stdout.split() == [b"7"]


def test_order_state_is_cleared_by_a_timer(spark, scratch):
    folder, root = scratch("in"), scratch("out")
    for at in (1_000_000, 9_000_000, 20_000_000):
        lines = order_lines(spark, [("order", f"u{at}", at)])
        add_files(lines, folder, 1)
        jobs.to_table(order_changes(streamed(lines, folder), keep_ms=2_000_000), root)
    held = (spark.read.format("statestore").option("stateVarName", "known").load(f"{root}/rows-checkpoint").collect())
    assert len(held) == 1


def test_a_stream_runs_at_its_pace_until_stopped(spark, scratch):
    lines = spark.createDataFrame([("x, y",), ("y",)], "line string")
    folder, root = add_files(lines, scratch("in"), 1), scratch("out")
    thread = threading.Thread(target=S.checkpointed_word_count, args=(streamed(lines, folder), root),
                              kwargs={"interval": "1 second"})
    thread.start()

    def checkpoints():
        path = f"{root}/checkpoint/commits"
        return len([n for n in os.listdir(path) if n.isdigit()]) if os.path.isdir(path) else 0

    for wanted in (1, 2):
        end = time.time() + 60
        while checkpoints() < wanted and time.time() < end:
            time.sleep(0.2)
        assert checkpoints() == wanted and thread.is_alive()
        add_files(lines, folder, 1)
    for query in spark.streams.active:
        query.stop()
    thread.join(60)
    # The checkpoint is still there, and a later run goes on from it.
    assert {r.word: r.cnt for r in S.checkpointed_word_count(streamed(lines, folder), root).collect()} == {"x": 3, "y": 6}


def test_forbidden_line_fails_the_word_count(spark, scratch):
    # Made-up lines; the second one holds the forbidden capital letter.
    lines = spark.createDataFrame([("x, y",), ("An entry",)], "line string")
    with pytest.raises(StreamingQueryException):
        S.checkpointed_word_count(streamed(lines, add_files(lines, scratch("in"), 1)), scratch("out"), restarts=1, restart_delay_s=0.1)


def test_failed_query_starts_four_times_for_three_restarts(spark, scratch):
    lines, starts = spark.createDataFrame([("x",)], "line string"), []

    def fail(batch, batch_id):
        starts.append(batch_id)
        raise ValueError("made to fail")

    writer = streamed(lines, add_files(lines, scratch("in"), 1)).writeStream.foreachBatch(fail)
    with pytest.raises(StreamingQueryException):
        jobs.run_stream(writer, scratch("ck"), restarts=3, restart_delay_s=0.1)
    assert len(starts) == 4


def test_a_batch_written_twice_changes_nothing(spark):
    changes = spark.createDataFrame([("a", 1, 0), ("a", 5, 1), ("a", 5, 1), (None, 2, 1), ("b", None, 2), ("b", 7, 0)],
                                    "k string, v int, batch_id long")
    assert rows_of(jobs.newest(changes, ["k"])) == [("a", 5), ("b", None), (None, 2)]


def test_ingest_stream_splits_every_line_once(spark, scratch):
    # Made-up event lines, some deliberately malformed.
    lines = ['{"event":"a","time":1740960000000}', "{bad", "", '{"nu":"yes"}', '{"event":"b"}']
    df = spark.createDataFrame([(i, "f", l) for i, l in enumerate(lines)], "log_seq long, source_file string, line string")
    folder, root = add_files(df, scratch("in"), 2), scratch("ingest")
    for _ in range(2):
        table = ingest.ingest_stream(streamed(df, folder), root)
    assert sorted(r.log_seq for r in ingest.ingested_events(spark, table).collect()) == [0, 4]
    assert sorted(r.log_seq for r in ingest.ingested_quarantine(spark, table).collect()) == [1, 2, 3]


def test_sliding_counts_and_text_files_as_streams(spark, scratch):
    folder = scratch("txt")
    os.makedirs(f"{folder}/a")
    for name, text in (("a/one.txt", "b a\nA  c\n"), ("two.txt", "a\n")):
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    counts = S.word_count_stream(text_stream(spark, folder, max_files_per_trigger=1), scratch("out"))
    assert {r.word: r.cnt for r in counts.collect()} == {"a": 3, "b": 1, "c": 1}
    ticks = spark.createDataFrame([(i, f"{k},2025-03-03 00:{m:02d}:07") for i, (k, m) in enumerate(
        [("A", 5), ("B", 1), ("A", 9), ("A", 1), ("A", 5)])], "tick_seq long, line string")
    got = S.sliding_key_counts_stream(streamed(ticks, add_files(ticks, scratch("in"), 5)), scratch("out"))
    assert rows_of(got) == rows_of(events.sliding_key_counts(ticks).select(got.columns))


def test_topic_round_trip(spark, scratch):
    from clickflow.sinks.topic import publish, read_topic
    from clickflow.sources.streams import topic_stream
    source, target = {"path": scratch("topic_in")}, {"path": scratch("topic_out")}
    publish(spark.createDataFrame([("x y",), ("y",), (None,)], "value string"), "lines", source)  # made-up messages
    got = S.word_count_topic(topic_stream(spark, "lines", source), scratch("out"), target)
    assert rows_of(got) == [("x", 1, "(x 1)"), ("y", 2, "(y 2)")]
    assert sorted(r.value for r in read_topic(spark, target, "word-counts").collect()) == ["(x 1)", "(y 2)"]


def test_both_stores_hold_the_same_counts_after_a_restart(spark, scratch):
    lines = spark.createDataFrame([("a, B,,",), ("b,  ,c",), ("",), ("a",)], "line string")
    folder, root = scratch("in"), scratch("out")
    for n in (1, 2):
        add_files(lines, folder, 2)
        counts, pairs = S.word_count_fanout(streamed(lines, folder), root)
        assert rows_of(counts) == [("a", 2 * n), ("b", 2 * n), ("c", n)]
        assert rows_of(pairs) == [("a", str(2 * n)), ("b", str(2 * n)), ("c", str(n))]


@pytest.mark.parametrize("count", [
    S.word_count_stream, S.word_count_fanout, lambda rows, root: S.word_count_topic(rows, root, {"path": f"{root}/topics"})],
    ids=["stream", "fanout", "topic"])
def test_parts_of_keyed_state_do_not_follow_the_shuffle(spark, scratch, monkeypatch, count):
    monkeypatch.setattr(jobs, "STATE_PARTS", 2)
    lines, root = spark.createDataFrame([("a b c d e f g",)], "value string"), scratch("out")
    before = spark.conf.get(jobs.PARTITIONS)
    count(streamed(lines, add_files(lines, scratch("in"), 1)).withColumn("line", F.col("value")), root)
    parts = [n for n in os.listdir(f"{root}/checkpoint/state/0") if n.isdigit()]
    assert len(parts) == 2 < int(before) and spark.conf.get(jobs.PARTITIONS) == before


def test_batches_of_a_table_follow_its_bytes_not_its_files(spark, scratch):
    lines, folder = spark.createDataFrame([("a,b",)] * 20, "line string"), scratch("in")
    add_files(lines, f"{folder}/lines.parquet", 20)

    def batches(**bound):
        root = scratch("out")
        counts, _ = S.word_count_fanout(table_stream(spark, folder, "lines", **bound), root)
        assert rows_of(counts) == [("a", 20), ("b", 20)]
        return len([n for n in os.listdir(f"{root}/checkpoint/commits") if n.isdigit()])

    one = max(os.path.getsize(f"{folder}/lines.parquet/{n}") for n in os.listdir(f"{folder}/lines.parquet"))
    assert (batches(), batches(max_bytes_per_trigger=10 * one)) == (1, 2)


def test_published_batches_follow_the_bytes_of_a_topic(spark, scratch):
    records, folder, root = spark.createDataFrame([("a b",)] * 12, "value string"), scratch("in"), scratch("out")
    add_files(records, f"{folder}/records.parquet", 12)
    counts = S.word_count_topic(table_stream(spark, folder, "records"), root, {"path": f"{root}/topics"})
    assert rows_of(counts) == [("a", 12, "(a 12)"), ("b", 12, "(b 12)")]
    assert len([n for n in os.listdir(f"{root}/topics") if n.startswith("publish-")]) == 1
