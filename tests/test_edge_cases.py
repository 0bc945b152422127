"""Cross-sell and up-sell on a small hand-built basket set with odd rows.

Receipts hold repeated lines, NULL products, a NULL receipt, an anonymous
sale and a tie at the cut-off, so every rule about NULLs, repeats and ties is
exercised.
"""

import pytest

from basketlake.operators import recommend as rec

LINES = [
    ("b1", "1", "A"), ("b1", "1", "A"), ("b1", "1", "B"), ("b1", "1", "B"), ("b1", "1", "C"),
    ("b2", "1", "A"), ("b2", "1", "C"),
    ("b3", "2", "A"), ("b3", "2", "D"), ("b3", "2", "E"), ("b3", "2", "F"), ("b3", "2", "G"),
    ("b4", "3", "H"),
    ("b5", "3", "B"), ("b5", "3", None), ("b5", "3", None), ("b5", "3", None), ("b5", "3", None), ("b5", "3", None),
    (None, "4", "A"), (None, "4", "H"),
    ("b6", None, "B"), ("b6", None, "C"),
]

CROSS = {
    "A": [("B", 4), ("C", 3), ("D", 1), ("E", 1), ("F", 1)],
    "B": [("A", 4), ("C", 3)],
    "C": [("A", 3), ("B", 3)],
    "D": [("A", 1), ("E", 1), ("F", 1), ("G", 1)],
    "E": [("A", 1), ("D", 1), ("F", 1), ("G", 1)],
    "F": [("A", 1), ("D", 1), ("E", 1), ("G", 1)],
    "G": [("A", 1), ("D", 1), ("E", 1), ("F", 1)],
}

UP = {
    "1": [("H", 2), ("D", 1), ("E", 1), ("F", 1), ("G", 1)],
    "2": [("B", 4), ("C", 3), ("H", 2)],
    "3": [("A", 5), ("C", 3), ("D", 1), ("E", 1), ("F", 1)],
    "4": [("B", 4), ("C", 3), ("D", 1), ("E", 1), ("F", 1)],
}


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "sale_id string, customer_id string, product_id string")


def ranked(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: (r[key], r["rank"])):
        out.setdefault(r[key], []).append((r["recommended_product_id"], r["score"]))
    return out


def test_cross_sell_counts_line_pairs_and_breaks_ties_by_id(spark, lines):
    assert ranked(rec.cross_sell(lines).collect(), "product_id") == CROSS


def test_cross_sell_one_and_batch_equal_the_full_ranking(spark, lines):
    assert ranked(rec.cross_sell(lines, products="A").collect(), "product_id") == {"A": CROSS["A"]}
    assert rec.cross_sell(lines, products="H").count() == 0
    assert rec.cross_sell(lines, products="Z").count() == 0
    batch = ranked(rec.cross_sell(lines, products=["A", "A", "H", "Z", "D"]).collect(), "product_id")
    assert batch == {"A": CROSS["A"], "D": CROSS["D"]}


def test_up_sell_for_everybody(spark, lines):
    assert ranked(rec.up_sell(lines).collect(), "customer_id") == UP


def test_unknown_customer_gets_the_overall_best_sellers(spark, lines):
    got = ranked(rec.up_sell(lines, customers=["99", "2", "2"]).collect(), "customer_id")
    assert got == {"99": [("A", 5), ("B", 4), ("C", 3), ("H", 2), ("D", 1)], "2": UP["2"]}


def test_null_product_can_take_a_slot_then_drops_out(spark, lines):
    lists = {
        r["customer_id"]: r["recommended_product_ids"]
        for r in rec.to_lists(rec.up_sell(lines, keep_null_product=True), "customer_id").collect()
    }
    assert lists == {
        "1": ["H", "D", "E", "F"],
        "2": ["B", "C", "H"],
        "3": ["A", "C", "D", "E"],
        "4": ["B", "C", "D", "E"],
    }


def test_customer_owning_everything_gets_no_row(spark):
    only_b1 = spark.createDataFrame(LINES[:5], "sale_id string, customer_id string, product_id string")
    assert rec.up_sell(only_b1).count() == 0


def test_scores_are_symmetric_and_never_self(spark, lines):
    rows = rec.co_purchase_counts(lines).collect()
    scores = {(r["product_id"], r["recommended_product_id"]): r["score"] for r in rows}
    assert all(a != t for a, t in scores)
    assert all(scores[(t, a)] == s for (a, t), s in scores.items())


def test_results_do_not_depend_on_partitioning(spark, lines):
    spread = lines.repartition(7)
    assert ranked(rec.cross_sell(spread).collect(), "product_id") == CROSS
    assert ranked(rec.up_sell(spread.coalesce(1)).collect(), "customer_id") == UP


def test_single_customer_path_matches_the_batch_path(spark, lines):
    assert ranked(rec.up_sell(lines, customers="99").collect(), "customer_id") == {
        "99": [("A", 5), ("B", 4), ("C", 3), ("H", 2), ("D", 1)]
    }
    for c in UP:
        assert ranked(rec.up_sell(lines, customers=c).collect(), "customer_id") == {c: UP[c]}
    single = rec.to_lists(rec.up_sell(lines, customers="1", keep_null_product=True), "customer_id")
    assert [r["recommended_product_ids"] for r in single.collect()] == [["H", "D", "E", "F"]]
    assert [tuple(r) for r in rec.cold_start(lines, k=3).collect()] == [("A", 5, 1), ("B", 4, 2), ("C", 3, 3)]


def test_scale_conf_bounds():
    from basketlake.session import MAX_SHUFFLE_PARTITIONS, scale_conf

    small = scale_conf(10**8, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    huge = scale_conf(100 * 1024**4, cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_merge_latest_and_competition_rank(spark):
    from basketlake.operators.ranking import competition_rank
    from basketlake.operators.versions import merge_latest

    stored = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "k long, v long, x string")
    incoming = spark.createDataFrame([(1, 11, "a2"), (2, 10, "b2"), (3, 1, "c")], "k long, v long, x string")
    merged = sorted(map(tuple, merge_latest(stored, incoming, "k", "v").collect()))
    assert merged == [(1, 11, "a2"), (2, 10, "b"), (3, 1, "c")]  # a tie keeps the stored row

    values = spark.createDataFrame([(i, v) for i, v in enumerate([5, 3, 5, 1, 3, 5])], "id long, v long")
    ranks = dict((r.id, (r.r, r.n)) for r in competition_rank(values, "v", "r", total_out="n").collect())
    assert ranks == {3: (1, 6), 1: (2, 6), 4: (2, 6), 0: (4, 6), 2: (4, 6), 5: (4, 6)}


def test_requests_mix_id_types_and_repeats(spark):
    lines = spark.createDataFrame(
        [(1, 7, 100), (1, 7, 200), (2, 8, 100)], "sale_id long, customer_id long, product_id long"
    )
    got = rec.cross_sell(lines, products=[100, "100", "200"]).collect()
    assert sorted((r.product_id, r.recommended_product_id, r.score) for r in got) == [(100, 200, 1), (200, 100, 1)]
    assert rec.up_sell(lines, customers=[8, "8"]).count() == 1
