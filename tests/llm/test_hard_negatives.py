"""Hard negatives against brute force over all pairs."""

import random

import numpy as np
import pytest

from vitrine.llm import hard_negatives
from vitrine.llm.hard_negatives import mine_hard_negatives, packed_products

ROWS = "id long, label string, vector array<long>, score string, sought string"


@pytest.mark.parametrize("largest", [1, 3, 300, 10**6, 2**40, 2**62])
def test_packed_products_are_exact(largest):
    rng = random.Random(largest)
    a, v = (np.array([[rng.randint(-largest, largest) for _ in range(5)] for _ in range(n)], np.int64) for n in (4, 7))
    assert packed_products(a, v).tolist() == (a.astype(object) @ v.astype(object).T).tolist()
    assert packed_products(abs(a), -abs(v)).tolist() == (abs(a).astype(object) @ -abs(v).astype(object).T).tolist()


def _expected(rows, anchors):
    out = []
    for a_id, a_label, a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in rows if i != a_id and len(v) == len(a))
        for cost, positive, _ in [x for x in scored if x[2] == a_label][:5]:
            near = [x for x in scored if x[2] != a_label and -50 * cost <= -100 * x[0] <= -95 * cost][:3]
            out += [(a_id, positive, rank, i, -cost, -c) for rank, (c, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [4096, 16])
@pytest.mark.parametrize("largest", [2, 130, 2**30])
def test_negatives_match_brute_force(spark, monkeypatch, tile, largest):
    monkeypatch.setattr(hard_negatives, "VECTOR_TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", tile)
    rng = random.Random(largest)
    rows = [(i, "hot" if i % 3 else str(i % 8), [rng.randint(-largest // 3, largest) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, "short", [largest, i]) for i in range(4)] + [(300 + i, "thin", [largest, i]) for i in range(4)]
    odd = [(500, None, [1] * 6), (501, "hot", None), (502, "hot", []), (503, "hot", [1, None, 1, 1, 1, 1]), (None, "hot", [1] * 6), rows[3], rows[10]]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], ROWS)
    got = mine_hard_negatives(table.filter("id % 5 = 0"), table).collect()
    expected = _expected(rows, [r for r in rows if r[0] % 5 == 0])
    assert sorted(map(tuple, got)) == expected and len(expected) > 100


def test_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert mine_hard_negatives(empty, empty).count() == 0
