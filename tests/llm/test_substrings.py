"""Removal of repeated strings against counting all substrings."""

import random
from collections import Counter

import pytest

from basketlake.llm import substrings

SCHEMA = "doc_id long, text string, key long, spans string"


def _expected(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("shard", [8 << 20, 2000])
def test_equals_counting(spark, monkeypatch, shard):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard)
    monkeypatch.setattr(substrings, "PORTION", shard // 4)
    monkeypatch.setattr(substrings, "STRETCH", 700)
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "öl", "of", "river", "boat", "an", "x"]) for _ in range(n))
    passages = [prose(n) for n in (8, 12, 15, 20, 60)]
    texts = [prose(rng.randrange(60)) + rng.choice(passages) + prose(rng.randrange(300)) for _ in range(60)]
    texts += [None, "", texts[0], texts[0][:80], texts[1] + texts[1], "a" * 500, "ab" * 300, passages[4] * 5, passages[3] + prose(40) + passages[4]]
    rows = [(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)] + [(3, texts[3], 1, "x")]
    got = substrings.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), length=64).collect()
    want = sorted((repr(r[0]), *w) for r, w in zip(rows, _expected([r[1] for r in rows], 64)))
    assert sorted((repr(r.doc_id), r.n_bytes, len(r.spans), bytes(r.kept)) for r in got) == want
    assert any(w[2] > 1 for w in want)


def test_empty_table(spark):
    assert substrings.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_filed_together_have_the_pieces_of_each():
    rng = random.Random(4)
    texts = [bytes(rng.choice(b"abc ") for _ in range(rng.randrange(64, 400))) for _ in range(40)]
    texts += [texts[0][:64], texts[1] + texts[2]]
    text, start, count, key, _ = substrings.file_texts(texts, 64)
    for number, data in enumerate(texts):
        mine = text == number
        assert [c[mine].tolist() for c in (start, count, key)] == [c.tolist() for c in substrings.file_pieces(data, 64)]
