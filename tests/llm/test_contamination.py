"""Copies of benchmark items, exact and edited, among documents of everyday words."""

import random

import numpy as np

from basketlake.llm import contamination as c

DOCS = "doc_id long, text string, item_id string, similarity int"
ITEMS = "item_id long, text string, doc_id int"


def _score(a, b):
    """Smith-Waterman by the textbook."""
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            h[i + 1, j + 1] = max(0, h[i, j] + (c.MATCH if a[i] == b[j] else c.MISMATCH), h[i, j + 1] + c.GAP, h[i + 1, j] + c.GAP)
    return h.max() / (c.MATCH * len(a))


def test_alignment_equals_the_textbook():
    rng = random.Random(1)
    pairs = [([rng.randrange(6) for _ in range(rng.randrange(1, 14))], [rng.randrange(6) for _ in range(rng.randrange(1, 25))]) for _ in range(60)]
    got = c.align([np.array(a) for a, _ in pairs], [np.array(b) for _, b in pairs])
    assert np.allclose(got, [_score(a, b) for a, b in pairs])


def _texts():
    rng = random.Random(6)
    everyday = ["the", "of", "and", "to", "in"]
    words = [f"word{i}" for i in range(3000)]
    prose = lambda n: [rng.choice(everyday) if rng.random() < 0.5 else rng.choice(words) for _ in range(n)]
    items = [prose(rng.randrange(20, 50)) for _ in range(20)]
    rows, leaks = [], set()
    for i in range(300):
        text = prose(rng.randrange(400))
        if i % 10 == 0:
            copy = list(items[i // 10 % 20])
            if i % 20:  # an edited copy: a sixth of the words replaced, one dropped
                for at in range(0, len(copy), 6):
                    copy[at] = rng.choice(words)
                del copy[len(copy) // 2]
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() + "," for w in copy]
            leaks.add((i, i // 10 % 20))
        rows.append((i, " ".join(text), "x", 1))
    return [" ".join(i) for i in items], rows, leaks


def test_finds_copies_and_leaves_clean_documents_alone(spark, monkeypatch):
    items, rows, leaks = _texts()
    odd = [(900, None, "", 1), (901, "", None, None), (None, items[0], "x", 1), (902, "the of and " * 50_000, "x", 1), rows[0]]
    docs = spark.createDataFrame(rows + odd, DOCS)
    bench = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)] + [(50, None, 1), (51, "the of", 1), (None, "a b c", 1), (52, "", 1)], ITEMS)
    for size in (c.BLOCK_BYTES, 1500):  # at once, then item block by item block
        monkeypatch.setattr(c, "BLOCK_BYTES", size)
        got = c.benchmark_matches(docs, bench).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == sorted(leaks)
        assert all(r.similarity == 1 for r in got if r.doc_id % 20 == 0)
    kept = {r.doc_id for r in c.drop_contaminated(docs, bench).collect()}
    assert kept == {r[0] for r in rows + odd} - {d for d, _ in leaks}


def test_edited_copies_are_found_beside_full_ones(spark):
    rng = random.Random(8)
    items = [[f"word{rng.randrange(3000)}" for _ in range(rng.randrange(38, 60))] for _ in range(20)]
    rows = []
    for i, item in enumerate(items):
        edited = [f"other{at}" if at % 5 == 4 else word for at, word in enumerate(item)]
        rows += [(100 * i + copy, " ".join(item), "", 1) for copy in range(1 + i)] + [(100 * i + 99, " ".join(edited), "", 1)]
    bench = spark.createDataFrame([(i, " ".join(item), 1) for i, item in enumerate(items)], ITEMS)
    got = c.benchmark_matches(spark.createDataFrame(rows, DOCS), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted((r[0], r[0] // 100) for r in rows)


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b c", "", 1)], DOCS), spark.createDataFrame([], ITEMS)
    assert c.benchmark_matches(docs, bench).collect() == []
    assert c.benchmark_matches(docs.where("false"), spark.createDataFrame([(1, "a b c", 1)], ITEMS)).collect() == []
