"""Targets against an iterative version, totals near their targets, and stable reruns."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketlake.llm import mixture

SCHEMA = "doc_id long, text string, source string, size int, copies string"


def _targets(sizes, cap=3):
    """Reshare the excess again and again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(cap * sizes[s] for s in capped)
        rest = sum(weight[s] for s in order if s not in capped)
        out = {s: cap * sizes[s] if s in capped else left * weight[s] / rest for s in order}
        over = {s for s in order if out[s] > cap * sizes[s] + 1e-9}
        if not over:
            return out
        capped |= over


def _rows(n=3000):
    rng = random.Random(3)
    names = [None, "a", "B", "é", "z", "hot", "tiny"]
    rows = [
        (i, " ".join(["w"] * int(rng.paretovariate(0.9) * 5 % 4000)), "hot" if rng.random() < 0.4 else rng.choice(names[:-1]), 1, "x")
        for i in range(n)
    ]
    return rows + [(n, None, "a", 1, None), (n + 1, "", "a", 1, None), (None, "x y", "tiny", 1, None), rows[0], (n + 2, "", "empty", 1, "")]


@pytest.mark.parametrize("walk", [50_000, 200])
def test_every_source_comes_near_its_target(spark, monkeypatch, walk):
    monkeypatch.setattr(mixture, "WALK_ROWS", walk)
    monkeypatch.setattr(mixture, "SPARE_ROWS", 50)
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixture.mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len(re.findall(r"\S+", r["text"] or ""))
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    want = _targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(0.01 * want[s], 20 if s != "tiny" else 2)
    again = mixture.mix_sources(df.repartition(7)).collect()
    copies = [sorted(repr((r["doc_id"], r["text"], r["copies"])) for r in rows) for rows in (got, again)]
    assert copies[0] == copies[1]


@pytest.mark.parametrize("walk, spare, buckets", [(50_000, 1_000, 4096), (40, 10, 4096), (40, 10, 8)])
def test_all_that_fit_are_taken_however_long_the_source(spark, monkeypatch, walk, spare, buckets):
    for name, value in {"WALK_ROWS": walk, "SPARE_ROWS": spare, "BUCKETS": buckets}.items():
        monkeypatch.setattr(mixture, name, value)
    rng = random.Random(4)
    rows = [(s, s * 1000 + i, 0, rng.random(), 0 if rng.random() < 0.1 else rng.randrange(1, 300)) for s in range(3) for i in range(600)]
    rows += [(0, 9000, 0, 0.2, 40_000), (1, 9001, 0, 0.001, 90_000), (1, 9002, 0, 1.0, 1), (None, 9003, 0, 0.5, 7)]
    needs, want = {0: 45_000, 1: 60_000, 2: 10**6, None: 6}, set()
    for source, left in needs.items():
        for _, key, _, _, words in sorted((r for r in rows if r[0] == source), key=lambda r: r[3]):
            if words <= left:
                left -= words
                want.add(key)
    name = lambda source: None if source is None else f"s{source}"
    open_rows = spark.createDataFrame([(name(r[0]), *r[1:]) for r in rows], "_of string, _row_a long, _row_b long, order double, words long")
    got = mixture._fill(open_rows, spark.createDataFrame([(name(s), n) for s, n in needs.items()], "source string, need long")).collect()
    assert sorted(r["_row_a"] for r in got) == sorted(want)


def test_a_very_long_document_does_not_end_its_source(spark, monkeypatch):
    monkeypatch.setattr(mixture, "WALK_ROWS", 200)
    monkeypatch.setattr(mixture, "SPARE_ROWS", 20)
    rows = [(i, "w " * 20, "ab"[i % 2], 1, "") for i in range(2000)] + [(5000, "w " * 15_000, "a", 1, "")]
    for seed in range(3):
        got = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 1.0, "b": 4.0}, preference=F.lit(0), seed=seed).where("source = 'a'")
        taken, target = got.agg(F.sum(F.col("size") * F.col("copies")), F.first("target")).first()
        assert target - 20 < taken <= target


def test_preferred_documents_are_taken_more_often(spark):
    df = spark.createDataFrame([(i, "w w w", "ab"[i % 2], i // 2 % 2, "") for i in range(4000)], SCHEMA)
    weights = {"a": 1.0, "b": 9.0}
    got = mixture.mix_sources(df.withColumnRenamed("size", "liked"), weights, preference=F.col("liked"), strength=1.0)
    mean = {(r["source"], r["liked"]): r["m"] for r in got.groupBy("source", "liked").agg({"copies": "avg"}).toDF("source", "liked", "m").collect()}
    assert mean["a", 1] > mean["a", 0] and mean["b", 1] > mean["b", 0]


def test_empty_table(spark):
    assert mixture.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
