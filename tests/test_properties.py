"""Random small line sets (with NULL keys and repeated lines) against brute force."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlake.operators import recommend as rec

line = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),   # receipt
    st.one_of(st.none(), st.integers(1, 4)),   # shopper
    st.one_of(st.none(), st.integers(1, 8)),   # product
)
line_sets = st.lists(line, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_cross(rows, k=5):
    n = defaultdict(Counter)
    for b, _, p in rows:
        if b is not None and p is not None:
            n[b][p] += 1
    score = Counter()
    for counts in n.values():
        for a in counts:
            for t in counts:
                if a != t:
                    score[(a, t)] += counts[a] * counts[t]
    out = {}
    for (a, t), s in score.items():
        out.setdefault(a, []).append((t, s))
    return {a: sorted(v, key=lambda x: (-x[1], x[0]))[:k] for a, v in out.items()}


def brute_up(rows, k=5):
    pop = Counter(p for _, _, p in rows if p is not None)
    owned = defaultdict(set)
    for _, c, p in rows:
        if c is not None and p is not None:
            owned[c].add(p)
    out = {}
    for c in {c for _, c, _ in rows if c is not None}:
        cands = sorted(((p, s) for p, s in pop.items() if p not in owned[c]), key=lambda x: (-x[1], x[0]))[:k]
        if cands:
            out[c] = cands
    return out


def as_map(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: (r[key], r["rank"])):
        out.setdefault(r[key], []).append((r["recommended_product_id"], r["score"]))
    return out


@SETTINGS
@given(rows=line_sets)
def test_cross_sell_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "sale_id long, customer_id long, product_id long")
    assert as_map(rec.cross_sell(df).collect(), "product_id") == brute_cross(rows)


@SETTINGS
@given(rows=line_sets)
def test_up_sell_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "sale_id long, customer_id long, product_id long")
    assert as_map(rec.up_sell(df).collect(), "customer_id") == brute_up(rows)


def test_up_sell_is_the_same_whichever_part_of_the_ranking_is_broadcast(spark, monkeypatch):
    # Shopper 1 owns all products but 7 and 19; the products' popularity differs.
    rows = [(1, p) for p in range(20) if p not in (7, 19)]
    rows += [(c, p) for c in range(2, 12) for p in range(20) if (c * p) % 7 < c % 5]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long")
    sold, owned = {}, {}
    for customer, product in rows:
        sold[product] = sold.get(product, 0) + 1
        owned.setdefault(customer, set()).add(product)
    order = sorted(sold, key=lambda p: (-sold[p], p))
    want = sorted(
        (c, p, sold[p], i + 1) for c in owned for i, p in enumerate([p for p in order if p not in owned[c]][:5])
    )
    for hot_rows in (0, 3, 10_000):
        monkeypatch.setattr(rec, "HOT_ROWS", hot_rows)
        assert sorted(map(tuple, rec.up_sell(lines).collect())) == want
