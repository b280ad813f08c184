import random
import re

import numpy as np
import pytest

from clickflow.llm.personal_data import (KINDS, TAGS, Field, default_field, field_spans, masked, parse_example,
                                         personal_data, plain_spans, viterbi, word_features)
from clickflow.llm.personal_examples import EXAMPLES

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def by_pattern(text):
    found = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if accepted(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@pytest.mark.parametrize("alphabet", ["ab1@@..-_%+ é", "0123456789.. ", "0000055 -", "++01234567 ().-"])
def test_plain_spans_equal_the_patterns(alphabet):
    rng = random.Random(11)
    hits = 0
    for _ in range(4000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(70)))
        expected = by_pattern(text)
        hits += len(expected)
        assert plain_spans(text) == expected, text
    assert hits > 100


def test_viterbi_equals_the_best_of_all_ways():
    rng = np.random.default_rng(2)
    moves = rng.normal(size=(len(TAGS), len(TAGS)))
    lengths = np.array([1, 4, 0, 2, 5, 4, 6])
    starts = np.cumsum(lengths + 2) - lengths
    scores = rng.normal(size=(starts[-1] + lengths[-1] + 1, len(TAGS)))
    best = viterbi(scores, starts, starts + lengths, moves)
    for start, length in zip(starts, lengths):
        if length:
            own = scores[start:start + length]
            ways = np.array(np.meshgrid(*[range(len(TAGS))] * length, indexing="ij")).reshape(length, -1).T
            totals = own[np.arange(length), ways].sum(axis=1) + moves[ways[:, :-1], ways[:, 1:]].sum(axis=1)
            assert best[start:start + length].tolist() == ways[totals.argmax()].tolist()


def test_every_word_is_scored_by_its_features():
    # The text is made up for the test; its addresses stand far apart.
    lines = EXAMPLES[:3]
    rng = np.random.default_rng(5)
    weights = {f: rng.normal(size=len(TAGS)) for line in lines for fs in word_features(parse_example(line)[0]) for f in fs}
    texts = ["my keys are at 5 dot example ! write to jane", "", "at", "and so on " * 40 + "sam (at) post"]
    field = Field(weights, np.zeros((len(TAGS), len(TAGS))))
    for text, tags in zip(texts, field.tags(texts)):
        words = re.findall(r"[^\W\d_]+|[0-9]+|[^\w\s]\s?|[_\d]", text)
        totals = [sum((weights.get(f, np.zeros(len(TAGS))) for f in fs), np.zeros(len(TAGS))) for fs in word_features(words)]
        assert tags.tolist() == [int(t.argmax()) for t in totals]


def test_field_adds_written_out_forms_and_leaves_numbers_alone():
    # People and numbers are made up for the test.
    hits = ["please write to tina (at) garden.example.org before noon", "call (718) 555-0163 after eight",
            "contact omar dot reed at mail dot example dot com today"]
    clean = ["the table has 18 rows and 244 columns", "we left at 10 and came back at 12", "section 3.1.4 is new in 2021"]
    found = field_spans(hits + clean, default_field())
    assert [[s[2] for s in spans] for spans in found] == [["email"], ["phone"], ["email"], [], [], []]


def test_addresses_with_a_plain_at_need_no_digit_nearby():
    # People and addresses are made up for the test.
    hits = {"write to jane at example.org": "jane at example.org", "Write to Jane At Example.Org today": "Jane At Example.Org",
            "ask jane AT example.org": "jane AT example.org", "ask omar At example Dot com": "omar At example Dot com"}
    clean = ["we met at example.org", "more at www.example.com", "he stayed at home.Then he left", "look at the river. Then go"]
    found = field_spans([*hits, *clean], default_field())
    assert [[text[a:b] for a, b, _ in spans] for text, spans in zip(hits, found)] == [[part] for part in hits.values()]
    assert found[len(hits):] == [[], [], [], []]


def test_columns_with_odd_rows(spark):
    # The addresses are made up for the test.
    texts = ["mail a.b@example.org or +1 (212) 555-0100", "", None, "x " * 300_000 + "c@example.org", "10.0.0.1 10.0.0.1"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    rows = docs.select("doc_id", personal_data("text").alias("found"), masked("text").alias("clean")).orderBy("doc_id").collect()
    assert [[s.kind for s in r.found if s.plain] for r in rows] == [["email", "phone"], [], [], ["email"], ["ip", "ip"]]
    assert [r.clean for r in rows] == ["mail <email> or <phone>", "", None, "x " * 300_000 + "<email>", "<ip> <ip>"]
    assert docs.limit(0).select(personal_data("text")).collect() == []
