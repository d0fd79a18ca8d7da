"""Checks of the raw exports against each other, and where late deliveries lose their time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_export_timestamp
from vitrine.functions.money import money
from vitrine.operators.common import join_dimension
from vitrine.operators.facts import delivery_delay
from vitrine.session import new_run_dir

AUDITED = ["shop_orders", "order_lines", "order_payments", "order_reviews", "shop_customers", "catalog_products", "sellers", "category_names"]


def _absent(rows: DataFrame, key: str, other: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Rows, the same with a flag for keys that the other table lacks, and the test of that flag.

    The tables exchange their keys only; whole records move just when very many keys are absent.
    """
    absent = (rows.select(key).distinct().join(other.select(key).distinct(), key, "left_anti")
              .filter(F.col(key).isNotNull()).withColumn("_absent", F.lit(True)))
    return rows, join_dimension(rows, absent, key), F.col("_absent").isNotNull() | F.col(key).isNull()


def audit_exports(exports: dict[str, DataFrame], order_facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report (check_name, n_records, n_bad), and the failing records as (check_name, copies, record).

    A record that fails a check of repeated rows stands in the second table once, with its ``copies`` beyond the first;
    all others have one copy per row.  ``record`` is JSON, since the checks concern different tables.  The failing records are
    found once and stored; the report counts them there.
    """
    orders, lines, payments, reviews = (exports[x] for x in ("shop_orders", "order_lines", "order_payments", "order_reviews"))
    paid = order_facts.filter("n_items > 0 and total_payment_value is not null")
    difference = money("total_payment_value") - money("total_price") - F.coalesce(money("total_freight"), F.lit(0))
    timed = orders.filter("order_delivered_customer_date is not null and order_purchase_timestamp is not null")
    checks = {
        "line_without_order": _absent(lines, "order_id", orders),
        "payment_without_order": _absent(payments, "order_id", orders),
        "review_without_order": _absent(reviews, "order_id", orders),
        "line_without_product": _absent(lines, "product_id", exports["catalog_products"]),
        "line_without_seller": _absent(lines, "seller_id", exports["sellers"]),
        "order_without_customer": _absent(orders, "customer_id", exports["shop_customers"]),
        "category_without_translation": _absent(exports["catalog_products"].filter("product_category_name is not null"),
                                                "product_category_name", exports["category_names"]),
        "delivered_before_purchase": (timed, timed, F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")),
        "invalid_review_date": (reviews, reviews, parse_export_timestamp("review_creation_date").isNull()),
        "payment_mismatch": (paid, paid, F.abs(difference) > F.lit("0.05").cast("decimal(3,2)")),
    }
    repeats = {"repeated_line": lines, "repeated_payment": payments, "repeated_review": reviews}
    found = []
    for name, (_, flagged, bad) in checks.items():
        failed = flagged.filter(bad).drop("_absent")
        found.append(failed.select(F.lit(name).alias("check_name"), F.lit(1).cast("long").alias("copies"), F.to_json(F.struct("*")).alias("record")))
    for name, rows in repeats.items():
        copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
        found.append(copies.select(F.lit(name), F.col("_rows") - 1, F.to_json(F.struct(*rows.columns))))
    spark = order_facts.sparkSession
    path = f"{new_run_dir(spark, 'audit')}/failing"
    reduce(DataFrame.union, found).write.parquet(path)
    failing = spark.read.parquet(path)
    checked = {name: rows for name, (rows, _, _) in checks.items()} | repeats
    records = reduce(DataFrame.union, [rows.agg(F.count(F.lit(1)).alias("n_records")).select(F.lit(name).alias("check_name"), "n_records")
                                       for name, rows in checked.items()])
    n_bad = failing.groupBy("check_name").agg(F.sum("copies").alias("n_bad"))  # a row per check
    report = records.join(F.broadcast(n_bad), "check_name", "left").select("check_name", "n_records", F.coalesce("n_bad", F.lit(0)).alias("n_bad"))
    return report, failing


STAGES = {"approval": ("order_purchase_timestamp", "order_approved_at"),
          "handover": ("order_approved_at", "order_delivered_carrier_date"),
          "transport": ("order_delivered_carrier_date", "order_delivered_customer_date")}


def late_delivery_causes(orders: DataFrame, lines: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per route from seller state to customer state: late orders, and how much longer each stage takes for them.

    ``orders`` holds one current row per order.  Only orders whose times are all known and in sequence count, once for each
    state that their sellers lie in.  ``extra_<stage>_days`` is the mean length of a stage over late orders minus that over
    the others; ``main_cause`` is the stage with the largest.  Times are added up in whole seconds.
    """
    ordered = F.lit(True)
    for before, after in STAGES.values():
        ordered = ordered & (F.col(after) >= F.col(before))
    seconds = {name: F.timestamp_diff("SECOND", F.col(before), F.col(after)) for name, (before, after) in STAGES.items()}
    timed = join_dimension(orders.filter(ordered), customers.select("customer_id", "customer_state"), "customer_id", "inner").select(
        "order_id", "customer_state", (delivery_delay("order_delivered_customer_date", "order_estimated_delivery_date") > 0).alias("late"),
        F.col("order_delivered_carrier_date").alias("handed_over"), *[x.alias(name) for name, x in seconds.items()])
    sold = join_dimension(lines.select("order_id", "seller_id", "shipping_limit_date"), sellers.select("seller_id", "seller_state"), "seller_id")
    states = sold.groupBy("order_id", "seller_state").agg(F.max("shipping_limit_date").alias("limit"))
    states = states.withColumn("limit", F.max("limit").over(Window.partitionBy("order_id"))).filter("seller_state is not null")
    late = F.col("late")
    routes = timed.join(states, "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(late & (F.col("handed_over") > F.col("limit")), 1)).alias("n_late_handover"),
        *[F.sum(F.when(late, F.col(x))).alias(f"{x}_late") for x in STAGES], *[F.sum(F.when(~late, F.col(x))).alias(f"{x}_other") for x in STAGES])
    extra = {x: (F.try_divide(F.col(f"{x}_late"), F.col("n_late")) - F.try_divide(F.col(f"{x}_other"), F.col("n_orders") - F.col("n_late"))) / 86400
             for x in STAGES}
    rows = routes.select("seller_state", "customer_state", "n_orders", "n_late", "n_late_handover",
                         *[x.alias(f"extra_{name}_days") for name, x in extra.items()])
    longest = F.greatest(*[F.col(f"extra_{x}_days") for x in STAGES])
    return rows.withColumn("main_cause", F.coalesce(*[F.when(F.col(f"extra_{x}_days") == longest, x) for x in STAGES]))
