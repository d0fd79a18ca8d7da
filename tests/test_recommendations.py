"""Products bought together and suggested review categories, against plain versions."""

from collections import defaultdict

import numpy as np
import pytest

from vitrine.operators import recommend

INDEX = "review_id string, text string, category string, review_score int, embedding array<float>"


def plain_partners(bought, k, min_people):
    buyers = defaultdict(set)
    for person, product in bought:
        buyers[product].add(person)
    rows = []
    for a in buyers:
        found = [(-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), -len(buyers[a] & buyers[b]), b)
                 for b in buyers if b != a and len(buyers[a] & buyers[b]) >= min_people]
        rows += [(a, i + 1, b, -n, -s) for i, (s, n, b) in enumerate(sorted(found)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("busy_products", [500, 12, 3, 1])
@pytest.mark.parametrize(("k", "min_people"), [(5, 2), (2, 1), (3, 4)])
def test_partners_match_a_plain_count_however_busy_the_buyers(spark, busy_products, k, min_people):
    rng = np.random.default_rng(busy_products + k)
    bought = {(f"u{u}", f"p{p:02d}") for u in range(30) for p in rng.integers(0, 40, rng.integers(1, 6))}
    bought |= {(f"all{u}", f"p{p:02d}") for u in range(3) for p in range(u, 45)}
    frame = spark.createDataFrame(sorted(bought), "customer_unique_id string, product_id string")
    got = recommend.bought_together(frame, k=k, min_people=min_people, busy_products=busy_products)
    assert sorted(tuple(r) for r in got.collect()) == plain_partners(bought, k, min_people)


def test_no_purchases_give_no_partners(spark):
    empty = spark.createDataFrame([], "customer_unique_id string, product_id string")
    assert recommend.bought_together(empty).collect() == []
