import base64
import os
import random

import pytest
import tiktoken

from clickflow.llm.byte_bpe import PATTERN, ByteBpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_decodes_exactly(spark, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(300)
             for alphabet in ("abthein ", "aé漢🙂 \n\t'st", "=- ", "0123 ,.", "a \u00a0\u2003\n¡", " \x1c\x85ab")]
    texts += ["", None, "<|endoftext|>", "a" * 30_000, " " * 5000 + "x", "=" * 4097, "don't  stop", "\x00\x1c "]
    bpe = ByteBpe(spark, RANKS)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = rows.select("doc_id", bpe.encode("text").alias("n")).withColumn("back", bpe.decode("n")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        assert list(row.n) == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_empty_table(spark):
    bpe = ByteBpe(spark, RANKS)
    assert spark.createDataFrame([], "text string").select(bpe.encode("text")).collect() == []


def test_pieces_merged_together_equal_those_merged_alone():
    import random

    import numpy as np

    from clickflow.llm.byte_bpe import Pairs, merged, merged_together
    # A made-up vocabulary over few letters, so that most merges compete.
    rng, ranks = random.Random(2), {bytes([b]): b for b in range(256)}
    while len(ranks) < 400:
        token = b"".join(rng.sample(sorted(t for t in ranks if t <= b"d" * 9 and t >= b"a"), 2))
        ranks.setdefault(token, len(ranks))
    pieces = [bytes(rng.choices(b"abcd\xff", weights=[9, 9, 9, 9, 1], k=rng.randint(2, 16))) for _ in range(2000)]
    for width in (2, 4, 8, 16):
        own = [p for p in pieces if width // 2 < len(p) <= width]
        ids, counts = merged_together(own, width, np.arange(256), Pairs(ranks))
        ends = np.cumsum(counts)
        assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == [merged(p, ranks) for p in own]
