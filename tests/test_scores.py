"""The highest scores of a row, against a full sort."""

import numpy as np
import pytest

from vitrine.functions.scores import near_top, near_top_products


@pytest.mark.parametrize("rows, width, k", [(50, 37, 5), (8, 5000, 5), (20, 3, 5), (9, 700, 15), (5, 1, 2)])
@pytest.mark.parametrize("slack", [0, 2])
def test_near_top_finds_all_scores_up_to_the_kth(rows, width, k, slack):
    scores = np.random.default_rng(width).integers(0, 50, (rows, width)).astype(float)
    least = np.sort(scores, axis=1)[:, -min(k, width)] - slack
    found = list(zip(*(x.tolist() for x in near_top(scores, k, slack)), strict=True))
    assert len(found) == len(set(found))
    assert {(r, c) for r in range(rows) for c in range(width) if scores[r, c] >= least[r]} <= set(found)


def test_excluded_entries_are_left_out():
    row, column = near_top(np.array([[-np.inf, 3.0, -np.inf], [-np.inf] * 3]), 2)
    assert (row.tolist(), column.tolist()) == ([0], [1])


@pytest.mark.parametrize("rows, width, k", [(50, 37, 5), (8, 5000, 5), (20, 3, 5), (300, 9001, 15), (5, 1, 2)])
def test_products_are_found_as_in_their_whole_matrix(rows, width, k):
    values = np.random.default_rng(width)
    left, right = values.integers(-3, 4, (rows, 6)).astype(float), values.integers(-3, 4, (width, 6)).astype(float)
    scores = left @ right.T
    least = np.sort(scores, axis=1)[:, -min(k, width)] - 1
    found = list(zip(*(x.tolist() for x in near_top_products(left, right, k, 1)), strict=True))
    assert len(found) == len(set(found))
    assert {(r, c) for r in range(rows) for c in range(width) if scores[r, c] >= least[r]} <= set(found)
