import random

from pyspark.sql import functions as F

from clickflow.llm import decontamination
from clickflow.llm.decontamination import ERRORS, Benchmark, distance_within, each_pass, plain


def edits_by_table(item, text):
    """Fewest edits between the item and any part of the text, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (c != d)))
        row = new
        best = min(best, row[-1])
    return best


def test_distance_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc", k=30)) + item[:rng.randrange(90)] + "".join(rng.choices("abc", k=20))
        assert distance_within(item, text, len(item)) == edits_by_table(item, text)


def edited(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        i = rng.randrange(len(out))
        out[i:i + rng.randrange(2)] = rng.choice(["", "q", "zz"[:1]])
    return "".join(out)


def test_equals_comparison_with_every_item(spark):
    rng = random.Random(8)
    words = ["stone", "river", "and", "the", "cold", "lamp", "into", "seven", "bird", "over", "grass"]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(5, 40)))) for i in range(25)]
    texts = []
    for i in range(80):
        key, item = rng.choice(items)
        budget = int(len(item) * ERRORS)
        middle = edited(rng, item, rng.choice([0, 1, budget, budget + 3, 3 * budget])) if i % 4 else ""
        texts.append(" ".join(rng.choices(words, k=30)) + f" {middle.upper()}\n\n" + " ".join(rng.choices(words, k=9)))
    texts += ["", None, items[3][1], "the " * 20_000 + items[5][1]]
    table = spark.createDataFrame(items + [(90, "too short"), (91, None), (None, items[0][1] * 2)], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    got = {(r.doc_id, r.hit["item"]): r.hit["edits"] for r in docs.select(
        "doc_id", F.explode(Benchmark(table).found_in("text")).alias("hit")).collect()}
    expected = {}
    for i, text in enumerate(texts[:-1]):
        for key, item in items:
            edits = edits_by_table(item, plain(text))
            if edits <= int(len(item) * ERRORS):
                expected[i, key] = edits
    assert {k: v for k, v in got.items() if k[0] < len(texts) - 1} == expected
    assert got[len(texts) - 1, 5] == 0


def test_short_items_stand_at_word_boundaries(spark):
    items = spark.createDataFrame([("a", "What is 7 times 8?"), ("b", "art"), ("c", "光合作用"), ("d", "x")], "item_id string, text string")
    texts = {"He asked: what is  7 times 8? Nobody knew.": {"a": 0}, "(What is 7 times 8)": {"a": 1}, "what is 17 times 8?": {"a": 1},
             "somewhat is 7 times 8?": {}, "the party starts": {}, "Modern art, then": {"b": 0}, "植物的光合作用很重要": {"c": 0}, "": {}}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: {h["item"]: h["edits"] for h in r.hits}
           for r in docs.select("text", Benchmark(items).found_in("text").alias("hits")).collect()}
    assert got == texts


def test_a_large_benchmark_is_searched_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARS", 100)
    rows = [(f"k{i}", f"question number {i} about the old harbour") for i in range(12)]
    items = spark.createDataFrame(rows, "item_id string, text string")
    docs = spark.createDataFrame([(f"so {text} it was",) for _, text in rows[:5]], "text string")
    held, most = set(), []
    made, closed = Benchmark.__init__, Benchmark.close
    monkeypatch.setattr(Benchmark, "__init__", lambda self, part: (held.add(self), most.append(len(held)), made(self, part))[-1])
    monkeypatch.setattr(Benchmark, "close", lambda self: (held.discard(self), closed(self))[-1])
    found = [r.hit["item"] for hits in each_pass(items, lambda b: docs.select(F.explode(b.found_in("text")).alias("hit")))
             for r in hits.where("hit.edits = 0").collect()]
    assert sorted(found) == ["k0", "k1", "k2", "k3", "k4"]
    assert len(most) > 3 and max(most) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert docs.select(Benchmark(none).found_in("text").alias("x")).first().x == []
    assert docs.limit(0).select(Benchmark(none).found_in("text").alias("x")).collect() == []
