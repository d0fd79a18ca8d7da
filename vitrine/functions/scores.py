"""The highest scores of every row of a matrix, found without sorting it."""

from __future__ import annotations

import numpy as np

STRIP = 64


def near_top(scores: np.ndarray, k: int, slack: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of every row's ``k`` highest scores and of all others within ``slack`` of the k-th, with some more.

    The columns fall into strips.  Each of a row's k best strip maxima is a score of its own, so the lowest of them is no
    higher than the row's k-th score, and only strips that reach it are looked at again.  Scores must not be NaN; entries
    of minus infinity are left out.
    """
    rows, width = scores.shape
    if not rows or not width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    strips = min(width, max(-(-width // STRIP), 8 * k))
    height = width // strips
    best = scores[:, : strips * height].reshape(rows, height, strips).max(axis=1)
    rest = width - strips * height
    best[:, :rest] = np.maximum(best[:, :rest], scores[:, strips * height :])
    k = min(k, strips)
    least = np.partition(best, strips - k, axis=1)[:, strips - k] - slack
    row, strip = np.nonzero(best >= least[:, None])
    found = []
    for start in range(0, width, strips):  # the strips' entries, one after another
        column = strip + start
        inside = column < width
        r, c = row[inside], column[inside]
        value = scores[r, c]
        kept = (value >= least[r]) & (value > -np.inf)
        found.append((r[kept], c[kept]))
    row, column = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, column


HEIGHT = 32
BLOCK = 1 << 18  # scores held at a time: 1 MB in single precision, which stays in a core's cache


def near_top_products(left: np.ndarray, right: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns that ``near_top`` finds in ``left @ right.T``, without writing all these scores to memory.

    The scores are made in small blocks, of which only every strip's maximum is kept; the few strips that reach a row's
    k-th best maximum are multiplied again.  ``slack`` must cover the rounding errors of a score.
    """
    rows, width = len(left), len(right)
    if not rows or not width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    height = max(1, min(HEIGHT, width // (8 * k)))
    step = max(1, BLOCK // rows // height) * height
    best = np.empty((-(-width // height), rows), left.dtype)
    for start in range(0, width, step):
        scores = right[start : start + step] @ left.T
        whole, strip = len(scores) // height, start // height
        scores[: whole * height].reshape(whole, height, rows).max(axis=1, out=best[strip : strip + whole])
        if whole * height < len(scores):
            best[strip + whole] = scores[whole * height :].max(axis=0)
    best = np.ascontiguousarray(best.T)
    strips = best.shape[1]
    k = min(k, strips)
    least = np.partition(best, strips - k, axis=1)[:, strips - k] - slack
    row, strip = np.nonzero(best >= least[:, None])
    found = []
    some = max(1, BLOCK // height // left.shape[1])
    for start in range(0, len(row), some):
        r = np.repeat(row[start : start + some], height)
        c = (strip[start : start + some, None] * height + np.arange(height)).ravel()
        inside = c < width
        r, c = r[inside], c[inside]
        value = np.einsum("ij,ij->i", left[r], right[c])
        kept = (value >= least[r]) & (value > -np.inf)
        found.append((r[kept], c[kept]))
    row, column = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, column
