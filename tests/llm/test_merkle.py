"""The manifest against a plain construction of the same trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from basketlake.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, size int"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(leaves):
    """Root of ``leaves`` and, for each, its steps ``(left, right)`` upwards."""
    steps, level, inside = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        parents, below = [], []
        for at in range(0, len(level), 3):
            run = level[at : at + 3]
            for k in range(len(run)):
                for leaf in inside[at + k]:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(_digest(*run))
            below.append([leaf for group in inside[at : at + 3] for leaf in group])
        level, inside = parents, below
    return level[0], steps


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _digest(*map(_field, row[:3]))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    out = []
    for g, (subroot, steps), above in zip(names, trees, upper):
        out += [(i if known else None, leaf, subroot, root, path + above) for (known, i, leaf), path in zip(sorted(groups[g]), steps)]
    return sorted(out, key=repr)


def _manifest(df):
    rows = merkle.build_manifest(df, ["doc_id", "source", "text"], keep=["size"])
    assert rows.columns == ["doc_id", "size", "leaf", "subroot", "root", "proof"]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_matches_plain_construction(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)  # small blocks need several rounds
    rows = [(i * 7 % 101, ["a", "ü", "B"][min(i % 9, 2)], f"text {i}\n", "x", i) for i in range(90)]
    rows += [(5, None, None, None, None), (None, None, "", "y", 1), (6, "", "alone", "y", 1), (7, "z", "twice", "", 2), (7, "z", "twice", "", 2)]
    got = _manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got), key=repr)
    assert found == _expected(rows)


def test_fold_finds_changed_rows(spark):
    df = spark.createDataFrame([(i, "s", f"text {i}", "x", i) for i in range(20)], SCHEMA)
    now = merkle.row_digest("doc_id", F.lit("s"), F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.concat(F.lit("text "), "doc_id")))
    rows = _manifest(df).withColumn("ok", merkle.fold(now, F.col("proof")) == F.col("root")).collect()
    assert {r.doc_id for r in rows if not r.ok} == {3}
    assert {len(r.proof) for r in rows} == {3}


def test_single_row_and_empty_table(spark):
    one = _manifest(spark.createDataFrame([(1, "s", "t", "x", 1)], SCHEMA)).collect()
    assert [(r.leaf == r.subroot == r.root, r.proof) for r in one] == [(True, [])]
    assert _manifest(spark.createDataFrame([], SCHEMA)).collect() == []
