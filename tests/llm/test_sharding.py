import zlib
from collections import Counter

from pyspark.sql import functions as F

from clickflow.llm.sharding import layout, place_documents, shard_of, tree


def test_places_sizes_and_slots(spark):
    texts = ["é" * (i % 50) for i in range(3000)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, "x", ""), (None, None, ""), (None, "y", "")]
    got = place_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"),
                          layout(40), layout(41)).collect()
    assert len(got) == len(rows)
    assert Counter((str(r.doc_id), r.size, r.text_crc32) for r in got) == Counter(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in range(40):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and 30 < len(slots) < 130
    assert len({r.shard for r in got if r.doc_id == 5}) == 1
    moved = {r.grown_shard for r in got if r.grown_shard != r.shard}
    assert moved == {40}


def test_changed_weight_moves_documents_only_into_its_subtree(spark):
    places = {s: (s // 6, s // 3, 1.0) for s in range(12)}
    before, after = tree(places), tree(places | {4: (0, 1, 3.0)})
    rows = spark.range(20_000).select(shard_of(F.col("id"), before).alias("a"), shard_of(F.col("id"), after).alias("b"))
    moves = Counter(map(tuple, rows.where("a <> b").collect()))
    assert moves and all(b // 6 == 0 for _, b in moves)
    assert not any(a // 3 == 1 and b // 3 == 0 for a, b in moves)
    share = Counter(r.b for r in rows.collect())[4] / 20_000
    assert abs(share - 3 / 14) < 0.02


def test_empty_table(spark):
    assert place_documents(spark.createDataFrame([], "doc_id long, text string"), layout(3)).collect() == []
