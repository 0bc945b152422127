"""Spans of personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

import random
import re

import pytest

from basketlake.llm import personal, queries

SCHEMA = "doc_id long, text string, kind int, found string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    values = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            fine = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fine[kind]:
                out.append((kind, match.start(), match.end()))
    return out


def _random_texts():
    rng = random.Random(11)
    parts = ["a@b.c", "x.y+z@mail-1.example.com", "_q@w.de.", "@", ".", "..", "7", "12", " 256.1.1.1", "1.2.3.4", ".5.6.7.8", "007.0.0.255", "4111 1111 1111 1111",
             "4111111111111111", "-", " ", "+", "+1 (938) 555-1226", "+49.30.1234567 ", "(", ")", "é", "𝄞", "\n", "word", "%", "5500-0000-0000-0004"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(600)]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(_random_texts())]
    rows += [(900, None, 1, None), (None, "a@b.c", None, None), (901, "", 1, "x"), rows[0], rows[0]]
    rows += [(902, "9" * 2000 + " a@b.c", 1, "x"), (903, "a" * 2000 + "@", 1, "x"), (904, "1.2.3.4, " * 2000, 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    result = personal.find_personal_data(df)
    assert result.columns == [*df.columns, "personal"]
    return rows, result.collect()


def test_strict_spans_match_plain_patterns(found):
    rows, got = found
    strict = [(r.doc_id, r.text, [(s.kind, s.start, s.end) for s in r.personal if s.strict]) for r in got]
    assert sorted(strict, key=repr) == sorted(((i, text, _expected(text)) for i, text, *_ in rows), key=repr)


def test_spans_hold_their_text(found):
    _, got = found
    assert all(r.text[s.start : s.end] == s.found for r in got for s in r.personal)


def test_written_out_addresses_are_added(spark):
    texts = [f"Please mail name{i}@example.com, thanks." for i in range(40)] + [f"phone +1 (938) 555-12{i:02}" for i in range(40)]
    texts += ["my card 4111 1111 1111 1111", "4111111111111111"]
    odd = ["Please mail jo.doe at example dot com today.", "We met at home.Then we left, at last.", "call (0938) 555 1226 now", "order 0938-555-1226"]
    df = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts + odd)], SCHEMA)
    added = {r.text: [(s.kind, s.found) for s in r.personal if not s.strict] for r in personal.find_personal_data(df).collect()}
    assert [added[text] for text in odd] == [[("email", "jo.doe at example dot com")], [], [("phone", "(0938) 555 1226")], []]
    assert not any(added[text] for text in texts)


def test_very_long_texts(spark):
    texts = ["9" * 300_000 + " a@b.c", "a" * 300_000 + "@", "1.2.3.4, " * 20_000]
    spans = personal.candidate_spans(spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], SCHEMA))
    assert {r.kind: r["count"] for r in spans.groupBy("kind").count().collect()} == {0: 1, 1: 20_000}


def test_empty_table(spark):
    assert personal.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_joins_spans(spark, sf001):
    rows = queries.personal_data(spark, sf001).collect()
    assert {len(r.base_sha256) for r in rows} == {64}
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 0
