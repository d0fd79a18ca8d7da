"""Search by text against a plain computation of every distance, and the laws of complaint themes."""

import re

import numpy as np
import pytest

from vitrine.__main__ import job_options
from vitrine.plans import jobs
from vitrine.plans.catalog import Catalog


def encoded(texts, vocabulary):
    """Unit sums of word vectors by text; texts without a known word are absent."""
    out = {}
    for text in texts:
        known = [vocabulary[w] for w in re.findall(r"[^\W\d_]+", (text or "").lower()) if w in vocabulary]
        total = np.sum(known, axis=0) if known else np.zeros(1)
        if np.linalg.norm(total) > 0:
            out[text] = total / np.linalg.norm(total)
    return out


def test_themes_group_comments_around_their_centres(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = jobs.complaint_themes(spark, tables).toPandas()
    index = jobs._index(Catalog.for_source(spark, tables)).filter("review_score <= 2").toPandas().set_index("review_id")
    assert len(rows) == len(index)
    units = np.stack(index.loc[rows["review_id"], "embedding"]).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    centres = np.array([units[rows["theme_id"] == t].mean(axis=0) for t in range(1, 9)])
    distance = ((units[:, None] - centres[None]) ** 2).sum(axis=2)
    own = distance[np.arange(len(rows)), rows["theme_id"] - 1]
    assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    sizes = rows.groupby("theme_id")["n_comments"].agg(["first", "size"])
    assert (sizes["first"] == sizes["size"]).all() and sizes["size"].is_monotonic_decreasing
    for _, theme in rows.assign(own=own).groupby("theme_id"):
        theme = theme.sort_values("typical_rank")
        assert theme["typical_rank"].tolist() == list(range(1, len(theme) + 1))
        assert (np.diff(theme["own"]) > -1e-9).all()


def test_job_options(spark, data_root):
    options = job_options(["region=SP", "start=2018-01-01"])
    assert job_options(["limit=5"]) == {"limit": 5}
    tables = f"{data_root}/sf0.001"
    want = jobs.build_order_facts(spark, tables).filter(
        "customer_state = 'SP' and order_purchase_timestamp >= '2018-01-01' and order_purchase_timestamp < '2018-09-01'")
    scoped = jobs.risk_orders(spark, tables, limit=200, **options).count()
    assert scoped == min(200, want.filter("is_late = 1").count())
