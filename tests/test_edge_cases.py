"""Calendar, rounding, tie and roll-forward edge cases on hand-made rows."""

import datetime as dt

from vitrine.operators import forecast

D = dt.date
ORDERS = ("order_id string, customer_state string, order_purchase_timestamp timestamp_ntz, "
          "total_payment_value double, total_price double, total_freight double, is_late int, "
          "review_score int, delivery_delay_days int, main_category string")


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def o(oid, ts, pay, late=0, price=10.0):
    return (oid, "SP", dt.datetime.fromisoformat(ts), pay, price, 1.0, late, 5, 0, "x")


def test_next_month_roll_forward(spark):
    last = spark.createDataFrame(
        [("telephony", D(2018, 8, 1), 42480.90, 19, 8, 30971.34, 26562.72, 0.0, 7)],
        "category_grouped string, month date, revenue double, month_index int, month_of_year int, "
        "revenue_lag1 double, revenue_lag2 double, revenue_roll3 double, category_enc int")
    r = forecast.next_month_features(last).first()
    assert (r["last_known_month"], r["month"], r["month_index"], r["month_of_year"]) == (
        D(2018, 8, 1), D(2018, 9, 1), 20, 9)
    assert (r["revenue_lag1"], r["revenue_lag2"], r["category_enc"]) == (42480.90, 30971.34, 7)
    assert round(r["revenue_roll3"], 2) == 33338.32


class FixedGrowth:
    """A stand-in growth model: a fixed predicted ratio per group."""

    def __init__(self, ratios):
        self.ratios = ratios

    def transform(self, df):
        from pyspark.sql import functions as F

        pred = F.lit(None).cast("double")
        for group, ratio in self.ratios.items():
            pred = F.when(F.col("category_grouped") == group, F.lit(ratio)).otherwise(pred)
        return df.withColumn("prediction", pred)


def _groups(spark, rows):
    return spark.createDataFrame(rows, "category string, n_lines bigint, pooled boolean, category_grouped string")


def test_resolution_with_and_without_the_pooled_group(spark):
    req = spark.createDataFrame([("toys",), ("TOYS",), ("tiny",), ("nope",)], "category string")
    with_pool = _groups(spark, [("toys", 90, False, "toys"), ("tiny", 1, True, "Autres")])
    got = {r["category"]: (r["category_grouped"], r["resolved"])
           for r in forecast.resolve_categories(req, with_pool).collect()}
    assert got == {"toys": ("toys", True), "TOYS": ("Autres", True), "tiny": ("Autres", True),
                   "nope": ("Autres", True)}
    without = _groups(spark, [("toys", 90, False, "toys")])
    got = {r["category"]: (r["category_grouped"], r["resolved"])
           for r in forecast.resolve_categories(req, without).collect()}
    assert got["nope"] == (None, False) and got["toys"] == ("toys", True)


def test_forecast_clamps_growth_and_allocates_by_share(spark):
    nxt = spark.createDataFrame(
        [("toys", D(2018, 8, 1), D(2018, 9, 1), 20, 9, 1, 100.0, 80.0, 90.0),
         ("garden", D(2018, 8, 1), D(2018, 9, 1), 20, 9, 0, 0.0, 10.0, 5.0)],
        "category_grouped string, last_known_month date, month date, month_index int, month_of_year int, "
        "category_enc int, revenue_lag1 double, revenue_lag2 double, revenue_roll3 double")
    resolved = spark.createDataFrame([("toys", "toys", True), ("garden", "garden", True), ("x", None, False)],
                                     "category string, category_grouped string, resolved boolean")
    model = FixedGrowth({"toys": -0.5, "garden": 1.2345})
    got = {r["category"]: r for r in forecast.forecast_category_revenue(resolved, nxt, model).collect()}
    assert set(got) == {"toys", "garden"}
    assert (got["toys"]["growth_ratio"], got["toys"]["predicted_revenue_total"]) == (0.0, 0.0)
    assert (got["garden"]["growth_ratio"], got["garden"]["predicted_revenue_total"]) == (1.235, 0.0)

    shares = spark.createDataFrame([("garden", "SP", 0.75), ("garden", "RJ", 0.25)],
                                   "category_grouped string, customer_state string, state_share double")
    fc_rows = forecast.forecast_category_revenue(resolved, nxt, FixedGrowth({"toys": 1.0, "garden": 2.0}),
                                                 keep_unrounded=True)
    alloc = {(r["category"], r["state"]): r for r in
             forecast.allocate_forecast(fc_rows, shares, ["SP", "RJ", "AC"]).collect()}
    assert len(alloc) == 6
    assert alloc[("toys", "SP")]["state_share"] == 0.0       # absent pair
    assert alloc[("garden", "AC")]["predicted_revenue_state"] == 0.0
    assert alloc[("toys", "AC")]["predicted_revenue_total"] == 100.0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from vitrine.functions.dates import month_start, parse_export_timestamp, week_start

    # 00:30 on 15 October 2017 did not exist in Sao Paulo (clocks jumped to 01:00).
    df = spark.createDataFrame([("2017-10-15 00:30:00",)], "s string").select(
        parse_export_timestamp("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = df.select("t", month_start("t").alias("m"), week_start("t").alias("w"),
                      F.hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r["t"] == dt.datetime(2017, 10, 15, 0, 30) and r["h"] == 0
    assert (r["m"], r["w"]) == (D(2017, 10, 1), D(2017, 10, 9))
