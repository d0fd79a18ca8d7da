"""Dashboard, sales and product KPIs on three hand-made orders.

The expected values are worked out by hand from the definitions.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.operators import  products, timeseries

D = dt.date


def T(y, m, d):
    return dt.datetime(y, m, d)


ORDER_SCHEMA = ("order_id string, customer_id string, customer_unique_id string, customer_state string, "
                "order_status string, order_purchase_timestamp timestamp_ntz, n_items bigint, "
                "total_price double, total_freight double, total_payment_value double, "
                "main_category string, delivery_delay_days int, is_late int, review_score int")
ITEM_SCHEMA = ("order_id string, order_item_id bigint, product_id string, seller_id string, "
               "seller_state string, customer_id string, customer_state string, "
               "order_purchase_timestamp timestamp_ntz, price double, freight_value double, "
               "total_item_value double, estimated_margin double, freight_ratio double, "
               "same_state_delivery int, product_category_name string, "
               "product_category_name_english string, delivery_delay_days int")


@pytest.fixture()
def orders(spark):
    rows = [("ORD_1", "CUST_1", "U1", "SP", "delivered", T(2018, 3, 5), 1, 120.0, 30.0, 150.0, "electronics", -2, 0, 5),
            ("ORD_2", "CUST_2", "U2", "RJ", "delivered", T(2018, 3, 12), 1, 60.0, 20.0, 80.0, "toys", 4, 1, 2),
            ("ORD_3", "CUST_3", "U3", "SP", "delivered", T(2018, 4, 2), 1, 200.0, 20.0, 220.0, "electronics", -1, 0, 4)]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


@pytest.fixture()
def items(spark):
    rows = [("ORD_1", 1, "P1", "S1", "SP", "CUST_1", "SP", T(2018, 3, 5), 100.0, 20.0, 120.0, 15.0, 0.16, 1,
             "electronics", "electronics", None),
            ("ORD_2", 1, "P2", "S2", "SP", "CUST_2", "RJ", T(2018, 3, 12), 60.0, 20.0, 80.0, 5.0, 0.25, 0,
             "toys", "toys", None)]
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_scorecard(items, orders):
    got = rows(products.category_scorecard(items, orders))
    assert got == [(1, "electronics", 1, 15.0, 16.0, None, 0.0), (2, "toys", 1, 5.0, 25.0, None, 100.0)]


def test_unreviewed_lines_count_as_bad(spark, items, orders):
    no_score = orders.withColumn("review_score", F.lit(None).cast("int"))
    got = rows(products.category_scorecard(items, no_score))
    assert [r[-1] for r in got] == [100.0, 100.0]
    got = rows(products.category_scorecard(items, no_score, unreviewed_is_bad=False))
    assert [r[-1] for r in got] == [0.0, 0.0]


def test_weekly_features_need_four_lags(orders, items):
    feats = timeseries.weekly_features(
        timeseries.weekly_revenue(orders, "2018-01-01 00:00:00", "2018-12-31 00:00:00"),
        timeseries.weekly_supply(items, "2018-01-01 00:00:00", "2018-12-31 00:00:00"))
    assert feats.count() == 0
