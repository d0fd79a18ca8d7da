"""Approximate aggregates stay within their stated error."""

import math

from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.operators import approx
from vitrine.plans.catalog import Catalog


def test_distinct_buyers(spark, data_root):
    cat = Catalog(spark, f"{data_root}/sf0.01")
    facts = cat.order_facts()
    got = {r["month"]: r for r in approx.approx_distinct_buyers_by_month(facts).collect()}
    exact = (facts.filter(F.col("order_purchase_timestamp").isNotNull())
             .groupBy(month_start("order_purchase_timestamp").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_unique_id").alias("b")).collect())
    for r in exact:
        g = got[r["month"]]
        assert g["n_orders"] == r["n"]
        assert abs(g["buyers"] - r["b"]) <= max(3, 0.03 * r["b"])


def test_delivery_quantile_ranks(spark, data_root):
    cat = Catalog(spark, f"{data_root}/sf0.01")
    got = {r["customer_state"]: r for r in approx.approx_delivery_quantiles_by_state(
        cat.current_orders(), cat.raw("shop_customers")).collect()}
    cur = cat.current_orders().join(cat.raw("shop_customers"), "customer_id")
    days = {}
    for r in cur.collect():
        if r["order_purchase_timestamp"] and r["order_delivered_customer_date"] and r["customer_state"]:
            d = (r["order_delivered_customer_date"] - r["order_purchase_timestamp"]).total_seconds() / 86400
            days.setdefault(r["customer_state"], []).append(d)
    for state, values in days.items():
        values.sort()
        n = len(values)
        g = got[state]
        assert g["n_orders"] == n
        tol = max(1, 0.01 * n)
        for q, est in ((0.5, g["p50"]), (0.9, g["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
