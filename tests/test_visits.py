"""Trips and prices against their reference SQL, purchase sequences against a plain search."""

import datetime as dt
import random
from itertools import permutations

import pytest

from basketlake.plans import reference_sql, visits
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

JOBS = {"price_on_sale_day": visits.price_on_sale_day, "shopping_trips": visits.shopping_trips}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    assert_same_rows(JOBS[name](spark, tables).collect(), duckdb_rows(tables, reference_sql(name)))


def _follows(visits_of, pattern):
    at = -1
    for product in pattern:
        later = [t for t, products in visits_of.items() if t > at and product in products]
        if not later:
            return False
        at = min(later)
    return True


def test_sequences_match_a_plain_search(spark):
    rng, start = random.Random(4), dt.datetime(2026, 1, 1)
    lines, history = [], {}
    for customer in range(40):
        for visit in range(rng.randrange(2, 9)):
            at = rng.randrange(9)  # some visits of a customer start at the same time
            for product in rng.sample(range(6), rng.randrange(1, 4)):
                lines.append((customer, customer * 100 + visit, product, start + dt.timedelta(days=at)))
                history.setdefault(customer, {}).setdefault(at, set()).add(product)
    lines += lines[:20] + [(None, 1, 1, start), (1, None, 1, start), (50, 5000, None, start)]
    df = spark.createDataFrame(lines, "customer_id long, sale_id long, product_id long, sold_at timestamp")
    count = {p: sum(_follows(v, p) for v in history.values()) for n in range(1, 7) for p in permutations(range(6), n)}
    want = {p: (n, n / count[p[:-1]]) for p, n in count.items() if len(p) > 1 and n >= 9}  # a fifth of 41 customers
    assert any(len(p) > 2 for p in want)
    got = {tuple(r.products): (r.customers, r.confidence) for r in visits.purchase_sequences(df, 5, one_in=5).collect()}
    assert got == want
