"""Receipts are dealt to tasks by the pairs they make, not by their rows."""

import re
from collections import Counter

from basketlake.operators import recommend as rec


def test_more_pairs_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rec, "PAIRS_PER_TASK", 10)
    lines = spark.range(20).selectExpr("1L AS sale_id", "id AS product_id")
    assert rec.spread_receipts(rec.basket_counts(lines)).rdd.getNumPartitions() == 20  # 190 pairs
    assert {tuple(r) for r in rec.co_purchase_counts(lines).collect()} == {(a, b, 1) for a in range(20) for b in range(20) if a != b}


def test_no_lines_make_no_pairs(spark):
    assert rec.co_purchase_counts(spark.range(0).selectExpr("id AS sale_id", "id AS product_id")).collect() == []


def test_scores_are_added_up_in_tasks_of_bounded_size(spark, monkeypatch):
    """Product 0 has more pairs than a task should hold; its targets are dealt to several."""
    monkeypatch.setattr(rec, "PAIRS_PER_TASK", 20)
    sales = [(sale, product) for sale in range(30) for product in (0, 0, sale % 7 + 1, sale % 4 + 10, sale + 20)]
    lines = spark.createDataFrame(sales, "sale_id long, product_id long")
    want = Counter((a, t) for sale, a in sales for other, t in sales if sale == other and a != t)
    scores = rec.co_purchase_counts(lines)
    assert scores.rdd.getNumPartitions() == 19  # 360 ordered pairs
    assert sorted(map(tuple, scores.collect())) == sorted((*pair, score) for pair, score in want.items())
    best = [
        (a, t, want[a, t], rank)
        for a in sorted({a for a, _ in want})
        for rank, t in enumerate(sorted((t for x, t in want if x == a), key=lambda t: (-want[a, t], t))[:3], 1)
    ]
    assert sorted(map(tuple, rec.cross_sell(lines, k=3).collect())) == sorted(best)


def test_receipts_are_dealt_out_once(spark, tmp_path, monkeypatch, capsys):
    """Counting an anchor's partners reuses the receipts that its pairs are formed from, also with repeated and incomplete lines."""
    monkeypatch.setattr(rec, "PAIRS_PER_TASK", 20)
    sales = [(sale, product) for sale in (*range(12), None) for product in (0, 0, None, sale, 20)] + [(99, 7)]
    spark.createDataFrame(sales, "sale_id long, product_id long").write.parquet(str(tmp_path / "lines"))
    scores = rec.co_purchase_counts(spark.read.parquet(str(tmp_path / "lines")))
    want = Counter((a, t) for sale, a in sales for other, t in sales if sale == other and None not in (sale, a, t) and a != t)
    assert sorted(map(tuple, scores.collect())) == sorted((*pair, score) for pair, score in want.items())
    scores.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_products_equally_often_on_a_receipt_share_a_score(spark, capsys):
    """A row that is dealt out has one score for all its targets, not one for each."""
    sales = [(1, product) for product in (1, 2, 2, 3, 3, 3, 4, 5, 5)] + [(2, 1), (2, 2), (3, 1), (None, 1), (None, 2), (1, None)]
    scores = rec.co_purchase_counts(spark.createDataFrame(sales, "sale_id long, product_id long"))
    want = Counter((a, t) for sale, a in sales for other, t in sales if sale == other and None not in (sale, a, t) and a != t)
    assert sorted(map(tuple, scores.collect())) == sorted((*pair, score) for pair, score in want.items())
    scores.explain("extended")
    assert re.search(r"MapInArrow add_up\(product_id#\d+L, _part#\d+, score#\d+L, targets#\d+\)", capsys.readouterr().out)


def test_receipts_without_a_change_add_no_scores(spark):
    """Lines that were there before score nothing again; a new line scores with all of them."""
    counts = spark.createDataFrame([(1, 10, 2, 2), (1, 20, 1, 1), (1, 30, 3, 1), (2, 10, 1, 1), (2, 20, 1, 1)], "sale_id long, product_id long, n long, before long")
    got = {tuple(r) for r in rec.pair_scores_by_anchor(counts, "sale_id", "product_id").collect()}
    assert got == {(10, 30, 4), (30, 10, 4), (20, 30, 2), (30, 20, 2)}
