"""Current orders and the two fact tables (order line and order).

Every dashboard, feature and model job reads these denormalised facts, so
they are built once from the raw exports and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import calendar_days
from vitrine.functions.money import money
from vitrine.operators.common import join_dimension

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date", "extracted_at"]

ITEM_FACT_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "seller_state",
                     "customer_id", "customer_state", "order_purchase_timestamp", "price",
                     "freight_value", "total_item_value", "estimated_margin", "freight_ratio",
                     "same_state_delivery", "product_category_name",
                     "product_category_name_english", "delivery_delay_days"]

ORDER_FACT_COLUMNS = ["order_id", "customer_id", "customer_unique_id", "customer_state",
                      "order_status", "order_purchase_timestamp", "n_items", "total_price",
                      "total_freight", "total_payment_value", "main_category",
                      "delivery_delay_days", "is_late", "review_score"]


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the export row with the latest extracted_at.

    Rows equal in (order_id, extracted_at) are copies, so the choice is
    unique.  ``max_by`` is an aggregate, combined per partition before the
    shuffle, so an order exported many times costs little.
    """
    rest = [c for c in orders.columns if c != "order_id"]
    return (orders.groupBy("order_id")
            .agg(F.max_by(F.struct(*rest), F.col("extracted_at")).alias("r"))
            .select("order_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with repeated (order_id, order_item_id) rows counted once.

    The de-duplication is an aggregate whose partial step runs before the
    shuffle, so even a group of copies holding a large share of the rows is
    reduced to one row per input partition before it moves.
    """
    return lines.dropDuplicates(["order_id", "order_item_id"])


def delivery_delay(delivered, estimated):
    """Calendar days from the estimated date to the delivery date; positive is late."""
    return calendar_days(delivered, estimated)


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the person and state of their customer record."""
    return join_dimension(orders, customers.select("customer_id", "customer_unique_id", "customer_state"),
                          "customer_id")


def build_item_facts(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     sellers: DataFrame, customers: DataFrame | None,
                     category_names: DataFrame, orders_are_current: bool = False) -> DataFrame:
    """Order-line facts: each distinct line with order, customer, product,
    category and seller attributes, and derived money measures (unrounded).

    Orders are joined to customers first (a table the size of orders), so the
    line table is shuffled once on order_id; product and seller dimensions are
    joined by key through ``join_dimension``: broadcast when their counted size
    is within a bound, otherwise shuffled with skew splitting.  The category
    translation table is a fixed taxonomy and is always broadcast.
    ``orders_are_current`` says that ``orders`` already holds one current row
    per order (a stored current-order table); without ``customers`` it comes
    from ``with_customers``.
    """
    cur = orders if orders_are_current else current_orders(orders)
    order_dim = (cur if customers is None else with_customers(cur, customers)).select(
        "order_id", "customer_id", "customer_state", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    prod = (products.select("product_id", "product_category_name")
            .join(F.broadcast(category_names.select("product_category_name",
                                                    "product_category_name_english")),
                  "product_category_name", "left"))
    d = join_dimension(join_dimension(distinct_lines(lines).join(order_dim, "order_id", "left"),
                                      prod, "product_id"),
                       sellers.select("seller_id", "seller_state"), "seller_id")
    price, freight = F.col("price"), F.col("freight_value")
    return d.select(
        "order_id", "order_item_id", "product_id", "seller_id", "seller_state", "customer_id",
        "customer_state", "order_purchase_timestamp", price.alias("price"),
        freight.alias("freight_value"),
        (money(price) + money(freight)).cast("double").alias("total_item_value"),
        (money(price) - money(freight)).cast("double").alias("estimated_margin"),
        F.try_divide(freight, F.when(price != 0, price)).alias("freight_ratio"),
        F.when(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull(),
               (F.col("seller_state") == F.col("customer_state")).cast("int"))
        .alias("same_state_delivery"),
        "product_category_name", "product_category_name_english",
        delivery_delay("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("delivery_delay_days"))


def line_rollup(item_facts: DataFrame) -> DataFrame:
    """Per order: line count, price and freight totals and the main category.

    The main category is the English name (native when untranslated) of the
    dearest line, the smallest order_item_id winning a tie.
    """
    cat = F.coalesce("product_category_name_english", "product_category_name")
    return (item_facts.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sum(money("price")).alias("price_sum"),
                 F.sum(money("freight_value")).alias("freight_sum"),
                 F.max_by(cat, F.struct(F.col("price"), (-F.col("order_item_id")).alias("k")))
                 .alias("main_category")))


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total of distinct (order_id, payment_sequential) payments.

    Copies are dropped map-side first (see ``distinct_lines``)."""
    return (payments.dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("order_id").agg(F.sum(money("payment_value")).alias("payment_sum")))


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: the lowest non-null review score among its review rows."""
    return (reviews.groupBy("order_id")
            .agg(F.min("review_score").cast("int").alias("review_score")))


def build_order_facts(orders: DataFrame, customers: DataFrame | None, item_facts: DataFrame,
                      payments: DataFrame, reviews: DataFrame,
                      orders_are_current: bool = False) -> DataFrame:
    """Order facts: one row per order from its current export row.

    The four inputs are each aggregated by order_id before joining, so all
    joins run on co-partitioned keys without a further shuffle.
    ``orders_are_current`` says that ``orders`` already holds one current row per order;
    without ``customers`` it comes from ``with_customers``.
    """
    cur = orders if orders_are_current else current_orders(orders)
    d = ((cur if customers is None else with_customers(cur, customers))
         .join(line_rollup(item_facts), "order_id", "left")
         .join(payment_rollup(payments), "order_id", "left")
         .join(review_rollup(reviews), "order_id", "left"))
    delay = delivery_delay("order_delivered_customer_date", "order_estimated_delivery_date")
    has_lines = F.col("n_items").isNotNull()
    return d.select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
        "order_purchase_timestamp",
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.col("price_sum").cast("double").alias("total_price"),
        F.when(has_lines, F.coalesce(F.col("freight_sum"), F.lit(0))).cast("double")
        .alias("total_freight"),
        F.col("payment_sum").cast("double").alias("total_payment_value"),
        "main_category",
        delay.alias("delivery_delay_days"),
        F.when(delay > 0, 1).when(delay.isNotNull(), 0).cast("int").alias("is_late"),
        "review_score")


def scope_orders(order_facts: DataFrame, cutoff="2018-09-01 00:00:00", region=None,
                 start=None) -> DataFrame:
    """Order facts inside a dashboard scope.

    Purchased before ``cutoff`` (exclusive), at or after ``start`` when given,
    and in customer state ``region`` when given; an empty string means no
    filter.  Rows without a purchase timestamp are never in scope.
    """
    ts = F.col("order_purchase_timestamp")
    cond = ts.isNotNull() & (ts < F.lit(cutoff).cast("timestamp_ntz"))
    if start not in (None, ""):
        cond = cond & (ts >= F.lit(start).cast("timestamp_ntz"))
    if region not in (None, ""):
        cond = cond & (F.col("customer_state") == F.lit(region))
    return order_facts.filter(cond)


def scope_items(item_facts: DataFrame, cutoff="2018-09-01 00:00:00") -> DataFrame:
    """Line facts purchased before the cutoff; lines without a timestamp are out."""
    ts = F.col("order_purchase_timestamp")
    return item_facts.filter(ts.isNotNull() & (ts < F.lit(cutoff).cast("timestamp_ntz")))
