"""Sources and sinks: text files, counters, tables, key-value store, UDF, partitions."""

import gzip
import os
import re

from clickflow import fsutil
from clickflow.functions.udfs import register_random_suffix
from clickflow.operators.enrich import line_stats
from clickflow.plans import connectors
from clickflow.sinks.files import newest_version
from clickflow.sinks.keyvalue import as_pairs, write_kv
from clickflow.sources.files import read_people_csv, read_text_tree


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_text_sink_two_files_replaced_by_a_second_run(spark, scratch):
    folder = scratch("sink")
    back = connectors.parallel_text_sink(lines_df(spark, [str(i) for i in range(1, 11)]), folder)
    assert sorted(int(r.line) for r in back.collect()) == list(range(1, 11))
    assert len(fsutil.data_files(spark, newest_version(spark, folder))) == 2
    again = connectors.parallel_text_sink(lines_df(spark, ["again"]), folder)
    assert [r.line for r in again.collect()] == ["again"]


def test_counters_after_write(spark, scratch):
    df = lines_df(spark, ["a", "", "  ", "\t", "b"]).repartition(3)
    out = connectors.count_rows_in_flight(df, scratch("count")).first()
    assert (out.rows_written, out.blank_lines) == (5, 3)


def test_text_tree_scan(spark, scratch):
    root = scratch("tree")
    os.makedirs(f"{root}/1/x")
    with open(f"{root}/1/a.txt", "w") as fh:
        fh.write("l1\nl2\r\nl3")
    with gzip.open(f"{root}/1/x/b.txt.gz", "wt") as fh:
        fh.write("g1\ng2")
    got = sorted((r.path, r.line) for r in read_text_tree(spark, root).collect())
    assert got == [("1/a.txt", "l1"), ("1/a.txt", "l2"), ("1/a.txt", "l3"), ("1/x/b.txt.gz", "g1"), ("1/x/b.txt.gz", "g2")]
    gz = read_text_tree(spark, root, glob="*.gz").count()
    assert gz == 2


def test_people_csv_fixture(spark, scratch):
    folder = scratch("people")
    os.makedirs(folder)
    with open(f"{folder}/people.csv", "w") as fh:
        # Made-up people for the test.
        fh.write("name;age;job\nIda Maria;47;pilot\nBo;x;cook\nUlf;8;")
    assert sorted((r.name, r.age) for r in read_people_csv(spark, folder).collect()) == [("Ida Maria", 47), ("Ulf", 8)]


def test_member_table_load_twice(spark, scratch):
    # Made-up member names for the test.
    rows = spark.createDataFrame([(7, " Zoë ", None, 4), (3, "Wanjiru", None, 5), (7, "Zoë", None, 9)],
                                 "member_id long, name string, inserted_at timestamp, insert_seq long")
    for _ in range(2):
        back = connectors.member_table_bulk_load(rows, "member_test", scratch("member"))
    assert sorted((r.member_id, r.name) for r in back.collect()) == [(3, "Wanjiru"), (7, " Zoë "), (7, "Zoë")]


class WritesToFiles:
    """Stands in for a key-value client in this test: one file per client, one line per call."""

    def __init__(self, folder):
        import uuid
        self.file = open(f"{folder}/{uuid.uuid4().hex}", "w")

    def set_many(self, pairs):
        self.file.write(f"{pairs}\n")

    def hset_many(self, name, pairs):
        self.file.write(f"{name} {pairs}\n")

    def close(self):
        self.file.close()


def test_pairs_reach_the_client_in_batches(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v long").coalesce(1)
    folder = str(tmp_path)
    write_kv(as_pairs(rows, "k", "v"), lambda: WritesToFiles(folder), "counts", pipeline_size=2)
    text = "".join(open(f"{folder}/{name}").read() for name in os.listdir(folder))
    assert text.splitlines() == ["counts [('a', '1'), ('b', '2')]", "counts [('c', None)]"]


def test_fresh_counts_replace_those_of_the_same_words(spark, scratch):
    store = spark.createDataFrame([("tea", 9), ("Tea", 4), ("jam", 1)], "word string, count int")
    for _ in range(2):
        store = connectors.word_count_upsert(lines_df(spark, ["tea,pie, tea"]), store, scratch("store"))
        assert sorted(map(tuple, store.collect())) == [("Tea", 4), ("jam", 1), ("pie", 1), ("tea", 2)]


def test_random_suffix_function(spark):
    register_random_suffix(spark, "rs_test")
    vals = [r[0] for r in spark.sql("SELECT rs_test(CAST(id AS STRING)) FROM range(1, 5)").collect()]
    assert all(re.fullmatch(r"[1-4]-[A-G]", v) for v in vals)
    register_random_suffix(spark, "rs_seeded", seed=3)
    a = spark.sql("SELECT rs_seeded('x')").first()[0]
    assert a == spark.sql("SELECT rs_seeded('x')").first()[0]


def test_map_partitions_enrich(spark):
    df = lines_df(spark, ["a b,c", "", None]).repartition(2)
    got = {r.line_id: (r.n_chars, r.n_tokens) for r in line_stats(df).collect()}
    assert got == {0: (5, 3), 1: (0, 0), 2: (0, 0)}


def test_second_external_table_shows_its_own_rows(spark, scratch):
    from clickflow.sinks.tables import register_external_table
    for rows in ([("a",)], [("b",), ("c",)]):
        folder = scratch("words")
        spark.createDataFrame(rows, "word string").write.parquet(folder)
        assert sorted(map(tuple, register_external_table(spark, "words_ext", folder).collect())) == rows


def test_csv_report_leaves_out_lines_that_do_not_parse(spark, scratch):
    # Made-up traffic lines, some of them corrupted on purpose.
    folder, out = scratch("csv"), scratch("report")
    spark.createDataFrame([(l,) for l in ["1,x.org,2.5", "x,x.org,100", '4,"q,2', "5,x.org,4", "9"]], "l string").write.text(folder)
    for _ in range(2):
        got = {r.domain: r.traffics for r in connectors.traffic_csv_table_report(spark, folder, out).collect()}
        assert got == {"x.org": 6.5, '"q': 2.0}


def test_words_found_in_a_side_table(spark):
    from clickflow.operators.joins import flag_membership
    words = spark.createDataFrame([("tea",), ("Tea",), (None,), ("jam",)], "word string")
    side = spark.createDataFrame([("tea",), ("tea",), (None,)], "word string")
    got = sorted(((r.word or ""), r.known) for r in flag_membership(words, "word", side).collect())
    assert got == [("", False), ("Tea", False), ("jam", False), ("tea", True)]


def test_every_row_of_a_batch_is_printed(capsys):
    from clickflow.sinks.console import print_rows
    print_rows("late", False, [(i, "w") for i in range(50)])
    assert capsys.readouterr().out.splitlines() == [f"late ({i}, 'w')" for i in range(50)]
