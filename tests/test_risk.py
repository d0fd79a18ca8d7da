"""Delivery risk: feature checks, label codes, bands, model laws and the
late-count intervals against exact Poisson-binomial quantiles."""

import math

import numpy as np
import pytest

from vitrine.operators import risk
from vitrine.plans.catalog import Catalog


def exact_quantiles(ps, levels=(0.1, 0.5, 0.9)):
    """Brute-force distribution of a sum of independent Bernoulli variables."""
    pmf = np.array([1.0])
    for p in ps:
        pmf = np.convolve(pmf, [1.0 - p, p])
    cdf = np.cumsum(pmf)
    return [int(np.searchsorted(cdf, q - 1e-12)) for q in levels], math.sqrt(sum(p * (1 - p) for p in ps))


@pytest.fixture()
def scored(spark):
    rows = [("SP", f"o{i}", 0.3) for i in range(400)] + [("RJ", f"r{i}", 0.05 + 0.1 * (i % 5)) for i in range(57)] \
        + [("AC", "a0", 0.0), ("AC", "a1", 0.0), ("AM", "m0", 1.0)]
    return spark.createDataFrame(rows, "customer_state string, order_id string, p double")


def test_simulated_interval_is_close_to_exact(scored):
    got = {r["customer_state"]: r for r in risk.late_count_interval(scored, ["customer_state"]).collect()}
    groups = {}
    for s, _, p in scored.collect():
        groups.setdefault(s, []).append(p)
    for state, ps in groups.items():
        (q10, q50, q90), sd = exact_quantiles(ps)
        r = got[state]
        assert r["n_orders_in_batch"] == len(ps)
        for est, exact in ((r["p10"], q10), (r["median"], q50), (r["p90"], q90)):
            assert abs(est - exact) <= 1 + 0.05 * sd
        assert r["p10"] <= r["median"] <= r["p90"] <= r["n_orders_in_batch"]
    assert (got["AC"]["p10"], got["AC"]["p90"]) == (0, 0)
    assert (got["AM"]["p10"], got["AM"]["p90"]) == (1, 1)


def test_normal_interval_within_error(scored):
    got = {r["customer_state"]: r for r in risk.late_count_interval_normal(scored, ["customer_state"]).collect()}
    groups = {}
    for s, _, p in scored.collect():
        groups.setdefault(s, []).append(p)
    for state, ps in groups.items():
        (q10, q50, q90), sd = exact_quantiles(ps)
        r = got[state]
        assert abs(r["mean_late"] - sum(ps)) < 1e-9
        for est, exact in ((r["p10"], q10), (r["median"], q50), (r["p90"], q90)):
            assert abs(est - exact) <= 2 + 0.15 * sd


def test_trials_are_clamped():
    assert risk.clamp_trials(10) == 1000 and risk.clamp_trials(10**6) == 20000


def test_bands(spark):
    df = spark.createDataFrame([(0.1499,), (0.15,), (0.2999,), (0.30,)], "p double")
    assert [r[0] for r in df.select(risk.risk_level("p")).collect()] == [
        risk.LOW, risk.MEDIUM, risk.MEDIUM, risk.HIGH]


def test_validation_lists_missing_fields(spark):
    row = {f: 1.0 for f in risk.REQUIRED_FIELDS}
    row.update({"order_id": "x", "category": "c", "customer_state": "SP", "pct_same_state": None,
                "avg_product_weight_g": None})
    cols = ["order_id"] + risk.REQUIRED_FIELDS
    df = spark.createDataFrame([tuple(row[c] for c in cols)],
                               ", ".join(f"{c} {'string' if c in ('order_id', 'category', 'customer_state') else 'double'}" for c in cols))
    r = risk.validate_delay_features(df).first()
    assert not r["valid"] and r["errors"] == ["pct_same_state", "avg_product_weight_g"]


def test_unknown_labels_get_code_zero(spark):
    train = spark.createDataFrame([("b",), ("Autres",), ("a",), (None,)], "category string")
    codes = {r["label"]: r["code"] for r in risk.label_codes(train, "category").collect()}
    assert codes == {"Autres": 0, "a": 1, "b": 2}
    df = spark.createDataFrame([("zz",), (None,), ("b",)], "category string")
    got = [r["category_enc"] for r in risk.encode(df, "category", risk.label_codes(train, "category"), "category_enc").orderBy("category").collect()]
    assert sorted(got) == [0, 0, 2]


@pytest.fixture(scope="module")
def model_and_features(spark, data_root):
    cat = Catalog(spark, f"{data_root}/sf0.01")
    feats = risk.delay_features(cat.order_facts(), cat.item_facts(), cat.raw("catalog_products"),
                                cat.raw("order_payments")).cache()
    return cat, feats, risk.fit_delay_model(feats, seed=0)


def test_model_laws(model_and_features):
    cat, feats, model = model_and_features
    hold = risk.holdout_predictions(feats, model).toPandas()
    assert len(hold) > 0
    assert hold["risk_probability"].between(0, 1).all()
    factors = risk.delay_top_factors(model)
    assert len(set(factors)) == 3 and set(factors) <= set(risk.MODEL_FEATURES)
    scored = risk.score_delay_risk(feats, cat.current_orders(), model, factors)
    for r in scored.collect():
        assert r["top_factors"] == factors and r["probability_calibrated"]
    what_if = risk.what_if_delay_risk(feats, model)
    n_pairs = model.category_codes.count() * model.state_codes.count()
    assert what_if.count() == n_pairs


def test_model_save_and_load(spark, model_and_features, scratch):
    _, feats, model = model_and_features
    model.save(f"{scratch}/delay")
    again = risk.DelayModel.load(spark, f"{scratch}/delay")
    a = risk.holdout_predictions(feats, model).orderBy("order_id").collect()
    b = risk.holdout_predictions(feats, again).orderBy("order_id").collect()
    assert [r["risk_probability"] for r in a] == [r["risk_probability"] for r in b]


def test_validate_records_types(spark):
    df = spark.createDataFrame([("1", "12.5", "x"), ("2", "abc", None)], "id string, amount string, label string")
    got = {r["id"]: r["errors"] for r in risk.validate_records(
        df, {"amount": "double", "label": "string", "absent": "int"}, "id").collect()}
    assert got == {"1": ["absent"], "2": ["amount", "label", "absent"]}
