"""Jobs see exports that arrive while an application runs."""

from helpers import export, ts

from vitrine.plans import jobs
from vitrine.sources.schemas import EXPORT_SCHEMAS


def test_new_exports_show_in_the_next_answer(spark, scratch):
    # Made-up orders; all other exports stay empty.
    for name in EXPORT_SCHEMAS:
        export(spark, name, []).write.parquet(f"{scratch}/{name}.parquet")

    def arrive(order_id: str, day: str) -> None:
        order = {"order_id": order_id, "customer_id": "c", "order_status": "shipped", "order_purchase_timestamp": ts(day),
                 "order_estimated_delivery_date": ts("2018-01-09"), "extracted_at": ts("2018-01-05")}
        export(spark, "shop_orders", [order]).write.mode("append").parquet(f"{scratch}/shop_orders.parquet")

    arrive("a", "2018-01-01")
    assert jobs.kpi_summary(spark, scratch).first()["total_orders"] == 1
    assert [r["n_orders"] for r in jobs.daily_state_metrics(spark, scratch).collect()] == [1]
    arrive("b", "2018-01-01")
    assert jobs.kpi_summary(spark, scratch).first()["total_orders"] == 2
    assert [r["n_orders"] for r in jobs.daily_state_metrics(spark, scratch).collect()] == [2]
    assert jobs.upsert_orders(spark, scratch).count() == 2
