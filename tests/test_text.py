"""Tokenizer: JVM split/trim rules, positions, drops."""
from clickflow.plans import words


def jvm_split(line: str, delim: str) -> list[str]:
    """Reference: split keeping leading/inner empties, dropping trailing ones."""
    if line == "":
        return [""]
    parts = line.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_batch_word_count_fixture(spark):
    df = lines_df(spark, ["Lamp,lamp , LAMP,desk", "desk,chair,sofa,desk,lamp,,,", " Tea"])
    got = {r.word: r.cnt for r in words.word_count(df).collect()}
    assert got == {"lamp": 4, "desk": 3, "chair": 1, "sofa": 1, "tea": 1}


def test_distinct_words_fixture(spark):
    df = lines_df(spark, ["b1,B1, b1,zz", "zz,c"])
    assert sorted(r.word for r in words.distinct_words(df).collect()) == [" b1", "B1", "b1", "c", "zz"]


def test_present_words_drops_blank_keeps_positions(spark):
    df = lines_df(spark, ["a \t b", "\x0b x"])
    got = sorted((r.line_id, r.pos, r.token) for r in words.present_words(df).collect())
    assert got == [(0, 1, "a"), (0, 3, "b"), (1, 2, "x")]
