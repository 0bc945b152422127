"""Basket analysis jobs against reference SQL or brute-force computations."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from basketlake.plans import basket_analysis as jobs
from basketlake.plans import reference_sql
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.001", "odd"]


def receipt_sets(tables):
    rows = duckdb_rows(
        tables,
        "SELECT sale_id, list(DISTINCT product_id) FROM receipt_lines "
        "WHERE sale_id IS NOT NULL AND product_id IS NOT NULL GROUP BY sale_id",
    )
    return [frozenset(items) for _, items in rows]


def apriori(baskets, threshold):
    """Plain level-wise Apriori: every set on at least ``threshold`` baskets."""
    counts = defaultdict(int)
    for b in baskets:
        for p in b:
            counts[frozenset([p])] += 1
    frequent = {s: c for s, c in counts.items() if c >= threshold}
    result = dict(frequent)
    size = 1
    while frequent:
        size += 1
        items = sorted({p for s in frequent for p in s})
        keep = set(items)
        counts = defaultdict(int)
        prev = set(frequent)
        for b in baskets:
            mine = sorted(keep & b)
            if len(mine) < size:
                continue
            for combo in combinations(mine, size):
                if all(frozenset(sub) in prev for sub in combinations(combo, size - 1)):
                    counts[frozenset(combo)] += 1
        frequent = {s: c for s, c in counts.items() if c >= threshold}
        result.update(frequent)
    return result


@pytest.mark.parametrize("scale", SCALES)
def test_pair_measures_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    got = jobs.pair_association_measures(spark, tables).collect()
    assert_same_rows(got, duckdb_rows(tables, reference_sql("pair_association_measures")))


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_itemsets_and_rules_equal_brute_force(spark, scale):
    tables = data_dir(scale)
    baskets = receipt_sets(tables)
    n = len(baskets)
    threshold = max(5, math.ceil(0.002 * n))
    expected = apriori(baskets, threshold)
    got = jobs.frequent_itemsets(spark, tables).collect()
    assert {tuple(r["items"]): r["receipts"] for r in got} == {
        tuple(sorted(s)): c for s, c in expected.items()
    }
    assert all(r["size"] == len(r["items"]) for r in got)
    rules = []
    for s, c in expected.items():
        if len(s) < 2:
            continue
        for item in s:
            ante = s - {item}
            conf = c / expected[ante]
            if conf >= 0.3:
                rules.append((tuple(sorted(ante)), item, c, conf, conf / (expected[frozenset([item])] / n)))
    got_rules = [tuple(r) for r in jobs.association_rules(spark, tables).collect()]
    assert_same_rows(got_rules, rules)


@pytest.mark.parametrize("scale", SCALES)
def test_similar_products_within_allowed_error(spark, scale):
    tables = data_dir(scale)
    by_product = defaultdict(set)
    for sale, product in duckdb_rows(
        tables,
        "SELECT DISTINCT sale_id, product_id FROM receipt_lines WHERE sale_id IS NOT NULL AND product_id IS NOT NULL",
    ):
        by_product[product].add(sale)
    eligible = {p: s for p, s in by_product.items() if len(s) >= 5}
    truth = {}
    for a, b in combinations(sorted(eligible), 2):
        j = len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])
        if j >= 0.3:
            truth[(a, b)] = j
    got = {(r[0], r[1]): r[2] for r in jobs.similar_products(spark, tables).collect()}
    for pair, sim in got.items():
        assert sim >= 0.5
        assert truth.get(pair, 0) >= 0.4 and abs(sim - truth[pair]) <= 0.1, (pair, sim, truth.get(pair))
    strong = [p for p, j in truth.items() if j >= 0.6]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


@pytest.mark.parametrize("scale", SCALES)
def test_components_equal_union_find(spark, scale):
    tables = data_dir(scale)
    edges = duckdb_rows(
        tables,
        "SELECT a, t FROM (" + reference_sql("co_purchase_counts").replace(
            "SELECT a.product_id, b.product_id AS recommended_product_id, count(*)::BIGINT AS score",
            "SELECT a.product_id AS a, b.product_id AS t, count(*)::BIGINT AS score",
        ) + ") WHERE score >= 10 AND a < t",
    )
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, t in edges:
        ra, rt = find(a), find(t)
        if ra != rt:
            parent[max(ra, rt)] = min(ra, rt)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = [(node, min(ms), len(ms)) for ms in members.values() for node in ms]
    assert_same_rows(jobs.product_components(spark, tables).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_summaries_within_bounds(spark, scale):
    tables = data_dir(scale)
    exact = dict(duckdb_rows(
        tables,
        "SELECT product_id, count(DISTINCT customer_id) FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY 1",
    ))
    est = dict(jobs.approx_distinct_buyers(spark, tables).collect())
    assert set(est) == set(exact)
    errors = [abs(est[p] - c) / c if c else float(est[p] != 0) for p, c in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    counts = dict(duckdb_rows(
        tables, "SELECT product_id, count(*) FROM receipt_lines WHERE product_id IS NOT NULL GROUP BY 1"
    ))
    m = sum(counts.values())
    top = jobs.approx_top_sellers(spark, tables).collect()
    assert len(top) <= 100
    c100 = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for p, e in top:
        assert counts[p] <= e <= counts[p] + 0.001 * m
    returned = {p for p, _ in top}
    assert all(p in returned for p, c in counts.items() if c > c100 + 0.001 * m)

    values = defaultdict(list)
    for store, value in duckdb_rows(
        tables,
        "WITH cur AS (SELECT * FROM receipt_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1) "
        "SELECT max(store_id), sum(quantity * coalesce(unit_price, 0) - discount) FROM cur "
        "WHERE sale_id IS NOT NULL GROUP BY sale_id",
    ):
        values[store].append(value)
    for row in jobs.approx_receipt_value_quantiles(spark, tables).collect():
        vals = sorted(values[row["store_id"]])
        n = len(vals)
        assert row["receipts"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
