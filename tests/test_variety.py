"""Varied lists against choosing the products one by one."""

import random

from basketlake.plans import variety


def _one_by_one(lines, department, k=5):
    sold = [p for _, p in lines if p is not None]
    popularity = {p: sold.count(p) for p in set(sold)}
    out = []
    for customer in {c for c, _ in lines if c is not None}:
        left, chosen = set(popularity) - {p for c, p in lines if c == customer}, []
        while left and len(chosen) < k:
            def worth(p):
                same = sum(department.get(p) is not None and department.get(p) == department.get(q) for q in chosen)
                return (-popularity[p] / (1 + same), p)

            chosen.append(min(left, key=worth))
            left.remove(chosen[-1])
        out += [(customer, p, department.get(p), popularity[p], rank) for rank, p in enumerate(chosen, 1)]
    return sorted(out)


def test_matches_choosing_one_by_one(spark):
    rng = random.Random(6)
    lines = [(rng.choice([None, *range(12)]), min(rng.choice([None, *range(30)]) or 0, rng.randrange(30))) for _ in range(400)]
    lines += [(99, None), (98, 29)] + [(97, p) for p in range(29)]
    tree = [(1, None), (2, None), (11, 1), (12, 1), (21, 2), (31, 77)]
    category = {p: rng.choice([11, 12, 12, 21, 31, 55, None]) for p in range(27)}  # 31 hangs on a missing parent, 55 is unknown
    department = {p: {11: 1, 12: 1, 21: 2}.get(c) for p, c in category.items()}
    got = variety.varied_lists(
        spark.createDataFrame(lines, "customer_id long, product_id long"),
        spark.createDataFrame([(p, c, 2) for p, c in category.items()] + [(0, 21, 1)], "product_id long, category_id long, updated_at long"),
        spark.createDataFrame([(i, parent, str(i)) for i, parent in tree], "category_id long, parent_id long, category_name string"),
    )
    assert got.columns == ["customer_id", "recommended_product_id", "department_id", "popularity", "rank"]
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[4])) == sorted(_one_by_one(lines, department), key=lambda r: (r[0], r[4]))
