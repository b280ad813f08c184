import base64
import os
import random

import tiktoken

import corpus_pipeline
from clickflow.llm.byte_bpe import PATTERN

WORDS = [f"word{i}" for i in range(600)]
#: Stand-ins for insults, made up for the test.
INSULTS = [f"grubble{c}" for c in "abcdefgh"]
QUESTION = "which river runs past the seven mills before it meets the northern sea near the old salt harbour"


def written(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def decoded(ids):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return {i: library.decode(list(row)) for i, row in ids.items()}


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    texts, toxic = {}, {}
    for i in range(400):
        words = rng.choices(WORDS, k=rng.randrange(40, 90))
        toxic[i] = int(i % 4 == 0)
        for _ in range(4 * toxic[i]):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts[i] = " ".join(words)
    texts[501] = texts[1]                      # an exact copy
    texts[502] = texts[2] + " word7"           # a near copy
    texts[503] = f"{texts[3][:90]} {QUESTION.replace('seven', 'sevn')} {texts[5][:80]}"
    texts[504] = f"{texts[6][:50]} write to someone@example.org soon"
    texts |= {505: "", 506: None}
    folder = scratch("tables")
    written(spark, folder, "documents", [(i, t, "en", None, len(t or "")) for i, t in texts.items()],
            "doc_id long, text string, lang string, source string, n_chars long")
    written(spark, folder, "labels", [(i, 1, t) for i, t in toxic.items()], "doc_id long, quality int, toxic int")
    written(spark, folder, "benchmark", [(1, QUESTION), (2, None)], "item_id long, text string")

    result = corpus_pipeline.run(spark, folder)
    kept = decoded({r.doc_id: r.ids for r in result.collect()})
    clean = {i for i in toxic if not toxic[i]}
    assert set(kept) == clean | {504, 505, 506}
    assert all(kept[i] == texts[i] for i in clean)
    assert kept[504].endswith("write to <email> soon") and kept[505] == kept[506] == ""


def test_different_texts_that_share_an_id_are_different_documents(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    rows = [(1, a), (2, b), (2, a + " word7"), (3, c), (3, d), (3, d), (4, b), (5, ""), (5, None), (None, a), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    expected = [(1, a), (2, b), (3, c), (3, d), (5, ""), (5, None), (None, a), (None, c)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_extra_columns_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "some words stand here", "a", "b"), (2, "others stand there", "a", "b"), (2, "others stand there", "a", "b")],
                                 "doc_id long, text string, other_id string, label string")
    folder = scratch("tables")
    written(spark, folder, "labels", [], "doc_id long, toxic int")
    written(spark, folder, "benchmark", [], "item_id long, text string")
    for rows, left in ((docs, 2), (docs.limit(0), 0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, folder)
            assert rows.columns == docs.columns, name
        assert corpus_pipeline.as_tokens(spark, rows, folder).count() == left
