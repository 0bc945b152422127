"""Cleaning and report jobs agree with their reference SQL."""

import pytest

from basketlake.plans import masterdata, reference_sql, reports
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

JOBS = {
    "current_receipt_lines": masterdata.current_receipt_lines,
    "current_catalog": masterdata.current_catalog,
    "current_shoppers": masterdata.current_shoppers,
    "duplicate_shoppers": masterdata.duplicate_shoppers,
    "orphan_references": masterdata.orphan_references,
    "quarantine_receipt_lines": masterdata.quarantine_receipt_lines,
    "category_paths": masterdata.category_paths,
    "category_sales_rollup": masterdata.category_sales_rollup,
    "receipt_summary": reports.receipt_summary,
    "daily_store_sales": reports.daily_store_sales,
    "shopper_profile": reports.shopper_profile,
    "late_arrivals": reports.late_arrivals,
    "basket_size_distribution": reports.basket_size_distribution,
    "top_sellers_by_store": reports.top_sellers_by_store,
    "repeat_purchase_rate": reports.repeat_purchase_rate,
    "channel_mix": reports.channel_mix,
    "rfm_scores": reports.rfm_scores,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    got = JOBS[name](spark, tables).collect()
    assert_same_rows(got, duckdb_rows(tables, reference_sql(name)))
