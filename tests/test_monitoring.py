"""Jobs that watch deliveries and forecasts: hand-worked rows, laws, and errors on months not seen in fitting."""

import datetime as dt

import numpy as np
import pytest

from vitrine.operators import forecast, products, risk, timeseries
from vitrine.plans import jobs
from vitrine.plans.catalog import Catalog

MAY = dt.datetime(2018, 5, 7)


def order_facts(spark, rows):
    """rows: (order_id, category, delay in days or None, score)."""
    data = [(o, MAY, "SP", c, d, None if d is None else int(d > 0), s) for o, c, d, s in rows]
    return spark.createDataFrame(data, "order_id string, order_purchase_timestamp timestamp_ntz, customer_state string, "
                                       "main_category string, delivery_delay_days int, is_late int, review_score int")


def test_delay_impact_adds_up(spark):
    rows = [("a", "x", 3, 1), ("b", "x", -1, 5), ("c", "x", -2, 4), ("d", None, 4, 2), ("e", "y", -3, None), ("f", "y", None, 3)]
    got = {(r["main_category"], r["all_orders"]): tuple(r)[2:] for r in products.delay_review_impact(order_facts(spark, rows)).collect()}
    assert got[("x", False)] == (2, 1, 4.5, 1.0, -3.5, round(float(np.corrcoef([3, -1, -2], [1, 5, 4])[0, 1]), 3))
    assert got[(None, False)] == (0, 1, None, 2.0, None, None)
    assert got[(None, True)][:5] == (2, 2, 4.5, 1.5, -3.0) and len(got) == 3
    empty = products.delay_review_impact(order_facts(spark, rows).limit(0)).collect()
    assert [tuple(r) for r in empty] == [(None, True, 0, 0, None, None, None, None)]


def test_weekly_forecast_uses_only_the_past(spark):
    first = dt.date(2017, 1, 2)
    weeks = [(first + dt.timedelta(7 * i), 100.0 + 10 * (i % 7) + 3 * i, 5) for i in range(40)]
    schema = "week date, revenue double, n_orders bigint"

    def forecasts(rows):
        out = timeseries.next_week_revenue(timeseries.weekly_revenue_models(spark.createDataFrame(rows, schema)))
        return {r["last_known_week"]: r for r in out.collect()}

    whole = forecasts(weeks)
    assert len(whole) == 13 and whole[weeks[-1][0]]["actual_revenue"] is None
    changed = forecasts(weeks[:35] + [(w, 9e6, n) for w, _, n in weeks[35:]])
    for week, _, _ in weeks[27:35]:
        assert whole[week]["predicted_next_week_revenue"] == changed[week]["predicted_next_week_revenue"]
    level = [np.mean([r for _, r, _ in weeks[max(0, i - 3):i + 1]]) for i in range(40)]
    slope, intercept = np.polyfit(level[:-1], [r for _, r, _ in weeks[1:]], 1)
    assert whole[weeks[-1][0]]["predicted_next_week_revenue"] == pytest.approx(intercept + slope * level[-1])
    assert len(forecasts(weeks[:22])) == 2 and not forecasts(weeks[:20])
    assert {r["predicted_next_week_revenue"] for r in forecasts([(w, 50.0, 1) for w, _, _ in weeks]).values()} == {50.0}


def test_forecasts_stay_close_to_the_last_known_value(spark, data_root):
    weekly = jobs.next_week_revenue(spark, f"{data_root}/sf0.1").toPandas()
    known = weekly.dropna(subset=["actual_revenue"])
    error = (known["predicted_next_week_revenue"] - known["actual_revenue"]).abs().mean()
    assert len(weekly) == 13 and error <= 2 * (known["last_known_revenue"] - known["actual_revenue"]).abs().mean()
    monthly = jobs.category_revenue_backtest(spark, f"{data_root}/sf0.1").toPandas()
    print("weekly", error, "monthly", monthly["model_mae"].sum(), monthly["baseline_mae"].sum())
    assert monthly["model_mae"].sum() <= 1.3 * monthly["baseline_mae"].sum()


def test_backtest_without_training_months(spark):
    panel = spark.createDataFrame(
        [("x", dt.date(2018, 5, 1), 10.0, 0, 5, None, None, None, 0), ("x", dt.date(2018, 6, 1), 30.0, 1, 6, 10.0, None, None, 0)],
        "category_grouped string, month date, revenue double, month_index int, month_of_year int, revenue_lag1 double, "
        "revenue_lag2 double, revenue_roll3 double, category_enc int")
    row = forecast.category_revenue_backtest(panel).first()
    assert tuple(row) == ("x", [10.0, 30.0], [0.0, 10.0], 15.0, 15.0)


def test_monitor_follows_from_the_holdout_rows(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    monitored = {r["month"]: r for r in jobs.monitor_delay_model(spark, tables).collect()}
    cat = Catalog.for_source(spark, tables)
    orders = cat.order_facts().select("order_id", "order_purchase_timestamp")
    rows = jobs.fit_delay_model(spark, tables).join(orders, "order_id").toPandas()
    for month, part in rows.groupby(rows["order_purchase_timestamp"].dt.strftime("%Y-%m-01")):
        got = monitored.pop(dt.date.fromisoformat(month))
        late, punctual = (part.loc[part["is_late"] == x, "risk_probability"].to_numpy() for x in (1, 0))
        wins = (late[:, None] > punctual).mean() + (late[:, None] == punctual).mean() / 2 if len(late) and len(punctual) else None
        assert got["n_orders"] == len(part)
        assert got["late_pct"] == pytest.approx(100 * part["is_late"].mean())
        assert got["predicted_late_pct"] == pytest.approx(100 * part["risk_probability"].mean())
        assert got["auc"] == pytest.approx(wins)
    assert not monitored


def test_a_later_application_loads_the_saved_model(spark, data_root, scratch):
    saved = []

    def build(path):
        saved.append(path)
        return "fitted"

    assert Catalog(spark, data_root, store=scratch).fitted("m", build, load=lambda p: "loaded") == "fitted"
    later = Catalog(spark, data_root, store=scratch)
    assert later.fitted("m", build, load=lambda p: ("loaded", p)) == ("loaded", saved[0])
    assert later.fitted("m", build) == "fitted" and len(saved) == 2


def test_risk_features_need_no_row_copies_or_self_join(spark, data_root):
    cat = Catalog.for_source(spark, f"{data_root}/sf0.001")
    features = risk.delay_features(cat.order_facts(), cat.item_facts(), cat.raw("catalog_products"), cat.raw("order_payments"))
    assert "Expand" not in features._jdf.queryExecution().optimizedPlan().toString()
    stored = cat.stored("features_for_plan", lambda: features)
    assert "Join" not in risk.valid_features(stored)._jdf.queryExecution().optimizedPlan().toString()
