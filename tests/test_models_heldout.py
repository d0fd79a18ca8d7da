"""Held-out accuracy of the fitted models at the largest sample scale."""

import numpy as np
import pandas as pd
import pytest

from vitrine.operators import forecast as fc
from vitrine.operators import risk
from vitrine.plans.catalog import Catalog


@pytest.fixture(scope="module")
def cat(spark, data_root):
    return Catalog(spark, f"{data_root}/sf0.1")


def auc(y, p):
    ranks = pd.Series(p).rank().to_numpy()
    pos = int(y.sum())
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_delay_model_ranks_and_calibrates_on_later_orders(cat):
    feats = risk.delay_features(cat.order_facts(), cat.item_facts(), cat.raw("catalog_products"),
                                cat.raw("order_payments")).cache()
    model = risk.fit_delay_model(feats, seed=0)
    hold = risk.holdout_predictions(feats, model).toPandas()
    y = hold["is_late"].to_numpy()
    p = hold["risk_probability"].to_numpy()
    assert y.sum() >= 200 and (1 - y).sum() >= 200
    assert auc(y, p) >= 0.65
    assert abs(p.mean() - y.mean()) <= 0.03


def test_growth_model_beats_the_training_mean(cat):
    panel = fc.category_month_panel(cat.item_facts()).cache()
    _, hold = fc.fit_growth_model(panel, seed=0)
    h = hold.toPandas()
    rows = fc.growth_training_rows(panel).toPandas()
    base = rows[rows["month"] < h["month"].min()]["growth_ratio"].mean()
    model_err = np.abs(h["predicted_growth_ratio"] - h["growth_ratio"]).mean()
    base_err = np.abs(base - h["growth_ratio"]).mean()
    assert model_err <= base_err
