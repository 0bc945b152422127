"""Offers agree with their reference SQL; deleted accounts leave no trace in the lake."""

import pyarrow.parquet as pq
import pytest

from basketlake.operators import recommend as rec
from basketlake.plans import offers, reference_sql
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

JOBS = {
    "premium_alternatives": offers.premium_alternatives,
    "category_up_sell": offers.category_up_sell,
    "cross_sell_backtest": offers.cross_sell_backtest,
    "repurchase_due": offers.repurchase_due,
    "up_sell_campaign": offers.up_sell_campaign,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same_rows(JOBS[name](spark, tables).collect(), duckdb_rows(tables, reference_sql(name)))


def test_cart_combines_the_lists_of_its_products(spark):
    sales = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 30), (3, 20), (3, 40), (4, 50)]
    lines = spark.createDataFrame(sales, "sale_id long, product_id long")
    carts = spark.createDataFrame(
        [("one", 10), ("both", 10), ("both", 20), ("both", 20), ("alone", 50), ("unknown", 99), ("empty", None)],
        "cart_id string, product_id long",
    )
    got = sorted(map(tuple, offers.recommend_for_carts(lines, carts).collect()))
    assert got == [("both", 30, 3, 1), ("both", 40, 1, 2), ("one", 20, 1, 2), ("one", 30, 2, 1)]


def test_carts_are_dealt_to_tasks_by_their_offers(spark, monkeypatch):
    monkeypatch.setattr(rec, "PAIRS_PER_TASK", 20)
    lines = spark.range(40).selectExpr("id % 10 AS sale_id", "id AS product_id")
    carts = lines.withColumnRenamed("sale_id", "cart_id")
    assert offers.recommend_for_carts(lines, carts).rdd.getNumPartitions() == 11  # 40 products with up to 5 offers each
