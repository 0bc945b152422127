"""Neighbour search against brute force, exact and relaxed."""

import numpy as np
import pytest

from basketlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, id string, shard int"


def _rows(n=1500, dims=16):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, dims))
    points = (centres[rng.integers(12, size=n)] + rng.normal(scale=0.4, size=(n, dims))).astype(np.float32)
    points[100:500] = points[0]  # a vector that many rows share
    rows = [(i, p.tolist(), 0, "x", 1) for i, p in enumerate(points)]
    odd = [None, [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [1.0, 2.0], []]
    return rows + [(n + 20 * i, v, None, None, None) for i, v in enumerate(odd)] + [(None, rows[0][1], 0, "", 0)]


def _expected(rows, k):
    good = [(i, np.array(v, np.float64)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, v in good:
        if q % 20 == 0:
            near = sorted((float(np.sqrt(((p - v) ** 2).sum())), i) for i, p in good if i != q and len(p) == len(v))
            out[q] = near[:k]
    return out


def _found(spark, rows, relax):
    df = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), relax=relax).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


@pytest.mark.parametrize("shard_rows", [20_000, 300])
def test_exact_search_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    rows = _rows()
    got, want = _found(spark, rows, 1.0), {q: n for q, n in _expected(rows, 10).items() if n}
    assert got.keys() == want.keys()
    for q in want:
        assert [i for _, i in got[q]] == [i for _, i in want[q]]
        assert np.allclose([d for d, _ in got[q]], [d for d, _ in want[q]], rtol=1e-12, atol=1e-12)


def test_relaxed_search_keeps_most_neighbours(spark):
    rows = _rows()
    got, want = _found(spark, rows, 1.5), _expected(rows, 10)
    hits = sum(len({i for _, i in got.get(q, [])} & {i for _, i in near}) for q, near in want.items())
    assert hits / sum(map(len, want.values())) > 0.9


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, empty).collect() == []
