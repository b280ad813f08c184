import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm.token_files import compress, expand, read_token_files, write_token_files

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("count,kinds", [(0, 1), (1, 1), (255, 3), (257, 40_000), (65_537, 1), (300_000, 50_000)])
def test_round_trip_of_ids(count, kinds):
    ids = (np.random.default_rng(count).pareto(1, count) * 9 % kinds).astype("<u4")
    assert np.array_equal(expand(compress(ids), count), ids)


def test_skewed_ids_take_little_room_and_damage_is_found():
    ids = np.where(np.random.default_rng(1).random(200_000) < 0.9, 7, 8).astype("<u4")
    segment = compress(ids)
    assert len(segment["words"]) < 200_000 / 8 * 0.6
    segment["words"] = segment["words"][:1000] + b"\0\0\0\0" + segment["words"][1004:]
    with pytest.raises(ValueError, match="damaged"):
        expand(segment, len(ids))


def test_files_hold_what_the_library_encodes(spark, scratch):
    tokenizer = Tokenizer.from_file(DEFINITION)
    tokenizer.encode_special_tokens = True
    texts = [None, "", "A short text.", "don't\tstop\n\nnow", "<|endoftext|> é漢🙂", "x" * 20_000, "a  b c\x1cd",
             "e ́ ΣΑΣ İ"] * 3 + ["many words here " * 3000]
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", ""), (100, "again", "")]
    path = scratch("tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path, DEFINITION)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]
    expected = sorted((str(r[0]), zlib.crc32(np.array(
        tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4").tobytes())) for r in rows)
    assert sorted((str(r.doc_id), zlib.crc32(r.ids)) for r in got) == expected


def test_empty_table(spark, scratch):
    path = scratch("tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, DEFINITION)
    assert read_token_files(spark, path).collect() == []
