"""The monthly outlook of every customer state, put together from the saved models' results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.customers import CHAMPIONS, DORMANT, NEW_SMALL_BASKETS, ONE_OFF_BIG_SPENDERS
from vitrine.operators.facts import scope_orders

SEGMENT_COLUMNS = {CHAMPIONS: "n_champions", DORMANT: "n_dormant", ONE_OFF_BIG_SPENDERS: "n_big_spenders", NEW_SMALL_BASKETS: "n_new_small"}


def state_outlook(states: DataFrame, group_revenue: DataFrame, shares: DataFrame, open_risk: DataFrame, segments: DataFrame,
                  order_facts: DataFrame, cutoff="2018-09-01 00:00:00") -> DataFrame:
    """Next month's revenue, late orders to expect and customers per segment, for every state in ``states``.

    ``group_revenue`` holds (category_grouped, revenue), the unrounded forecasts, split by ``shares``; ``open_risk`` holds
    (customer_state, risk_probability) of every open order.  People count in each state that they ordered from before the
    cutoff.  States without a forecast, open order or segmented customer have zeros.
    """
    revenue = shares.join(group_revenue, "category_grouped").groupBy("customer_state").agg(
        F.sum(F.col("revenue") * F.col("state_share")).alias("predicted_revenue"))
    late = open_risk.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_open_orders"), F.sum("risk_probability").alias("expected_late"))
    ordered = scope_orders(order_facts, cutoff).select("customer_state", "customer_unique_id").distinct()
    people = ordered.join(segments.select("customer_unique_id", "segment_name"), "customer_unique_id").groupBy("customer_state").agg(
        *[F.count(F.when(F.col("segment_name") == name, 1)).alias(column) for name, column in SEGMENT_COLUMNS.items()])
    # From here on every table has one row per state.
    rows = reduce(lambda left, right: left.join(right, "customer_state", "left"), [revenue, late, people], states.select("customer_state").distinct())
    return rows.fillna(0).filter("customer_state is not null")
