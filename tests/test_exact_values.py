"""Values that are rounded once, and dates that are read to the last character."""

import datetime as dt

import pytest

from vitrine.functions.dates import parse_export_timestamp
from vitrine.functions.money import exact_ratio, pct_of_counts
from vitrine.operators.forecast import allocate_forecast
from vitrine.plans.catalog import Catalog
from vitrine.sources.exports import coerce_dates, read_table, replace_table


@pytest.mark.parametrize(("num", "den", "digits", "expected"), [
    (40054, 10001, 2, 4.0), (1, 8, 2, 0.13), (-1, 8, 2, -0.13), (0, 5, 1, 0.0), (7, 0, 1, None), (None, 3, 1, None),
    (13 * 31 - 7 * 49, 49 * 31, 3, 0.039), (10**17, 3, 1, 33333333333333333.3)])
def test_ratios_are_rounded_once(spark, num, den, digits, expected):
    row = spark.createDataFrame([(num, den)], "num long, den long").select(exact_ratio("num", "den", digits)).first()
    assert row[0] == expected


def test_shares_are_rounded_once(spark):
    counts = spark.createDataFrame([(50, 100_001), (13 * 31 - 7 * 49, 49 * 31)], "part long, whole long")
    assert [r[0] for r in counts.select(pct_of_counts("part", "whole")).collect()] == [0.0, 3.9]  # not 0.1 and 4.0


def test_review_dates_are_strict_and_other_dates_tolerant(spark):
    values = ["2018-01-18 10:00:00", "2018-01-18 10:00:00\n", "2018-01-18", "2018-01-18 10:00:00.5", "18/01/2018"]
    frame = spark.createDataFrame([(v,) for v in values], "some_date string")
    strict = [r[0] for r in frame.select(parse_export_timestamp("some_date")).collect()]
    assert strict == [dt.datetime(2018, 1, 18, 10), None, None, None, None]
    tolerant = [r[0] for r in coerce_dates(frame).collect()]
    assert tolerant[2:] == [dt.datetime(2018, 1, 18), dt.datetime(2018, 1, 18, 10, 0, 0, 500_000), None]


def test_forecasts_spread_over_any_number_of_states(spark):
    forecast = spark.createDataFrame([("toys", "toys", 100.0)], "category string, category_grouped string, predicted_revenue_total double")
    shares = spark.createDataFrame([("toys", "s7", 0.25)], "category_grouped string, customer_state string, state_share double")
    rows = {r.state: r.predicted_revenue_state for r in allocate_forecast(forecast, shares, [f"s{i}" for i in range(700)]).collect()}
    assert len(rows) == 700 and rows["s7"] == 25.0 and sum(rows.values()) == 25.0


def test_a_store_outlives_its_catalog(spark, scratch):
    for n in (3, 5):
        catalog = Catalog(spark, "/exports", store=scratch)
        replace_table(spark.range(n), catalog.path("numbers"))
    assert read_table(spark, Catalog(spark, "/exports/", store=scratch).path("numbers")).count() == 5
    assert Catalog(spark, "/other", store=scratch).path("numbers") != catalog.path("numbers")
