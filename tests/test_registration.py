"""Names joined by likeness against comparing all of them, and card forms against their reference SQL."""

import datetime as dt
import random

import pytest

from basketlake.operators.names import comparable_name, similar_names
from basketlake.plans import reference_sql, registration
from tests.helpers import assert_same_rows, data_dir, duckdb_rows


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_finds_what_comparing_all_names_finds(spark, most):
    rng = random.Random(most)
    word = lambda: "".join(rng.choice("abç") for _ in range(rng.randrange(9)))
    left = [(i, rng.randrange(2), word()) for i in range(120)] + [(900, None, "abc"), (901, 1, None)]
    right = [(i, rng.randrange(2), word()) for i in range(120)] + [(900, None, "abc"), (901, 1, None)]
    got = similar_names(
        spark.createDataFrame(left + left[:3], "a long, born int, name string"), spark.createDataFrame(right, "b long, born int, name string"),
        ["born"], "name", most,
    )
    want = sorted(
        (a, b, _edits(x, y)) for a, born, x in left for b, other, y in right
        if born is not None and born == other and x and y and _edits(x, y) <= most
    )
    assert sorted((r.a, r.b, r.distance) for r in got.collect()) == want and want


def test_pieces_of_names_are_not_broadcast(spark, tmp_path, capsys):
    """A stored table looks small, but its names make many rows of pieces."""
    spark.createDataFrame([(1, 1, "ana lima")], "a long, born int, name string").write.parquet(str(tmp_path / "names"))
    left = spark.read.parquet(str(tmp_path / "names"))
    similar_names(left, left.withColumnRenamed("a", "b"), ["born"], "name").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_case_accents_and_spacing_do_not_count(spark):
    names = spark.createDataFrame([(" JOÃO  da\tSilva ",), ("João da silva",), (" ",), (None,)], "n string")
    assert [r[0] for r in names.select(comparable_name("n")).collect()] == ["joao da silva", "joao da silva", "", None]


def test_exchanged_and_unknown_birth_dates(spark):
    """Forms and customers made up for the test."""
    day = dt.date
    forms = [(1, "Ana Lima", day(1980, 3, 4)), (1, "Ana Lima", day(1980, 3, 4)), (2, "Ana Lima", day(1900, 1, 1)),
             (3, "Ana Lima", None), (4, "Ana Lima", day(1980, 4, 30)), (5, None, day(1980, 3, 4)), (6, "Anna Lyma", day(1980, 5, 5))]
    people = [(10, "ana lima", day(1980, 4, 3), 1), (11, "Ana Lima", day(1900, 1, 1), 1), (12, "Ana Lima", day(1980, 3, 4), 1),
              (12, "Rui Reis", day(1980, 3, 4), 2), (13, "Ana Lima", day(1980, 5, 5), 1)]
    got = registration.registered_customers(
        spark.createDataFrame(forms, "form_id long, full_name string, birth_date date"),
        spark.createDataFrame(people, "customer_id long, full_name string, birth_date date, updated_at long"),
    )
    want = [(1, 10, 0), (2, None, None), (3, None, None), (4, None, None), (5, None, None), (6, 13, 2)]
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_card_forms_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(registration.match_card_forms(spark, tables).collect(), duckdb_rows(tables, reference_sql("match_card_forms")))
