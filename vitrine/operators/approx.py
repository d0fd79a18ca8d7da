"""Approximate aggregates for very large order histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_start
from vitrine.operators.common import join_dimension


def approx_distinct_buyers_by_month(order_facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct buyers per purchase month.

    The sketch merges map-side, so no shuffle carries buyer ids.
    """
    return (order_facts.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))
            .select("month", F.col("n_orders").cast("bigint"), F.col("buyers").cast("bigint"))
            .orderBy("month"))


def approx_delivery_quantiles_by_state(current_orders: DataFrame, customers: DataFrame,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` keeps a mergeable quantile summary per state
    (rank error 1/accuracy), so a state holding a third of all orders is
    summarised map-side rather than gathered in one task.
    """
    days = (F.expr("timestampdiff(MICROSECOND, order_purchase_timestamp, order_delivered_customer_date)")
            .cast("double") / F.lit(86_400_000_000.0))
    delivered = current_orders.filter(F.col("order_purchase_timestamp").isNotNull()
                                      & F.col("order_delivered_customer_date").isNotNull())
    d = (join_dimension(delivered, customers.select("customer_id", "customer_state"),
                        "customer_id", how="inner")
         .filter(F.col("customer_state").isNotNull())
         .select("customer_state", days.alias("delivery_days")))
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
            .select("customer_state", F.col("n_orders").cast("bigint"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
