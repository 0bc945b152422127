"""Physical plans of the core jobs stay inside the JVM and never pair all rows."""

import pytest

from basketlake.operators import recommend as rec
from basketlake.session import read_table
from tests.helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda lines: rec.cross_sell(lines),
        lambda lines: rec.cross_sell(lines, products=100000),
        lambda lines: rec.cross_sell(lines, products=[100000, 100001]),
        lambda lines: rec.cross_sell_by_receipts(lines),
        lambda lines: rec.up_sell(lines),
        lambda lines: rec.up_sell(lines, customers=[1000000, -1]),
        lambda lines: rec.to_lists(rec.cross_sell(lines), "product_id"),
    ],
)
def test_no_cartesian_product_or_python_in_recommendations(spark, build):
    plan = plan_of(build(read_table(spark, data_dir("sf0.001"), "receipt_lines")))
    for op in FORBIDDEN:
        assert op not in plan


def test_scans_read_only_the_columns_they_need(spark):
    lines = read_table(spark, data_dir("sf0.001"), "receipt_lines")
    plan = plan_of(rec.cross_sell(lines))
    assert "ReadSchema: struct<sale_id:bigint,product_id:bigint>" in plan


def test_single_anchor_filter_reaches_the_scan(spark):
    lines = read_table(spark, data_dir("sf0.001"), "receipt_lines")
    plan = plan_of(rec.cross_sell(lines, products=100000))
    assert "EqualTo(product_id,100000)" in plan
