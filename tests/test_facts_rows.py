"""Fact tables and the review import built from small raw exports with odd rows."""

from helpers import export, ts

from vitrine.operators import facts
from vitrine.plans.catalog import Catalog
from vitrine.sources import reviews as review_source


def _tables(spark):
    orders = export(spark, "shop_orders", [
        # An earlier snapshot, then the current extract (repeated), of order A.
        {"order_id": "A", "customer_id": "c1", "order_status": "shipped",
         "order_purchase_timestamp": ts("2018-01-10 10:00:00"),
         "order_estimated_delivery_date": ts("2018-01-20 00:00:00"), "extracted_at": ts("2018-01-12 00:00:00")},
        {"order_id": "A", "customer_id": "c1", "order_status": "delivered",
         "order_purchase_timestamp": ts("2018-01-10 10:00:00"),
         "order_delivered_customer_date": ts("2018-01-22 23:59:00"),
         "order_estimated_delivery_date": ts("2018-01-20 00:00:00"), "extracted_at": ts("2018-01-25 00:00:00")},
        {"order_id": "A", "customer_id": "c1", "order_status": "delivered",
         "order_purchase_timestamp": ts("2018-01-10 10:00:00"),
         "order_delivered_customer_date": ts("2018-01-22 23:59:00"),
         "order_estimated_delivery_date": ts("2018-01-20 00:00:00"), "extracted_at": ts("2018-01-25 00:00:00")},
        # B: no lines, no payment, no customer row, null purchase time.
        {"order_id": "B", "customer_id": "c9", "order_status": "canceled",
         "order_estimated_delivery_date": ts("2018-02-01 00:00:00"), "extracted_at": ts("2018-02-02 00:00:00")},
    ])
    lines = export(spark, "order_lines", [
        {"order_id": "A", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": 10.0, "freight_value": 2.5,
         "shipping_limit_date": ts("2018-01-11 00:00:00")},
        {"order_id": "A", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": 10.0, "freight_value": 2.5,
         "shipping_limit_date": ts("2018-01-11 00:00:00")},
        {"order_id": "A", "order_item_id": 2, "product_id": "p2", "seller_id": "s2", "price": 30.0, "freight_value": None,
         "shipping_limit_date": ts("2018-01-11 00:00:00")},
        {"order_id": "A", "order_item_id": 3, "product_id": "p3", "seller_id": "s2", "price": 30.0, "freight_value": 0.0,
         "shipping_limit_date": ts("2018-01-11 00:00:00")},
        # A line whose order is in no export.
        {"order_id": "Z", "order_item_id": 1, "product_id": "p1", "seller_id": "s1", "price": 0.0, "freight_value": 1.0,
         "shipping_limit_date": ts("2018-01-11 00:00:00")},
    ])
    payments = export(spark, "order_payments", [
        {"order_id": "A", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 2, "payment_value": 20.1},
        {"order_id": "A", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 2, "payment_value": 20.1},
        {"order_id": "A", "payment_sequential": 2, "payment_type": "voucher", "payment_installments": 1, "payment_value": 50.2},
    ])
    reviews = export(spark, "order_reviews", [
        {"review_id": "r1", "order_id": "A", "review_score": 4, "review_creation_date": "2018-01-26 00:00:00",
         "review_answer_timestamp": "2018-01-27 10:00:00", "review_comment_message": " \t\r\n"},
        {"review_id": "r1", "order_id": "A", "review_score": 4, "review_creation_date": "2018-01-26 00:00:00",
         "review_answer_timestamp": "2018-01-28 10:00:00", "review_comment_message": "Chegou antes do prazo"},
        {"review_id": "r2", "order_id": "A", "review_score": 2, "review_creation_date": "31/12/2017",
         "review_answer_timestamp": None, "review_comment_message": "  Ótimo\r\nproduto 😀 "},
        {"review_id": "r3", "order_id": "B", "review_score": None, "review_creation_date": "2018-02-30 00:00:00",
         "review_answer_timestamp": "0000-00-00 00:00:00", "review_comment_message": "ok"},
    ])
    customers = export(spark, "shop_customers", [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": 1, "customer_state": "SP",
         "customer_city": "SAO PAULO "}])
    products = export(spark, "catalog_products", [
        {"product_id": "p1", "product_category_name": "beleza_saude", "product_weight_g": 100.0},
        {"product_id": "p2", "product_category_name": "sem_traducao", "product_weight_g": 300.0},
        {"product_id": "p3", "product_category_name": None}])
    sellers = export(spark, "sellers", [
        {"seller_id": "s1", "seller_zip_code_prefix": 2, "seller_city": "x", "seller_state": "SP"},
        {"seller_id": "s2", "seller_zip_code_prefix": 3, "seller_city": "y", "seller_state": "RJ"}])
    names = export(spark, "category_names", [
        {"product_category_name": "beleza_saude", "product_category_name_english": "health_beauty"}])
    return orders, lines, payments, reviews, customers, products, sellers, names


def test_current_orders_take_latest_extract(spark):
    orders = _tables(spark)[0]
    cur = {r["order_id"]: r["order_status"] for r in facts.current_orders(orders).collect()}
    assert cur == {"A": "delivered", "B": "canceled"}


def test_item_and_order_facts(spark):
    orders, lines, payments, reviews, customers, products, sellers, names = _tables(spark)
    items = facts.build_item_facts(lines, orders, products, sellers, customers, names)
    got = {(r["order_id"], r["order_item_id"]): r for r in items.collect()}
    assert len(got) == 4
    a1 = got[("A", 1)]
    assert (a1["total_item_value"], a1["estimated_margin"], a1["freight_ratio"]) == (12.5, 7.5, 0.25)
    assert a1["same_state_delivery"] == 1 and a1["product_category_name_english"] == "health_beauty"
    assert a1["delivery_delay_days"] == 2
    a2 = got[("A", 2)]
    assert a2["total_item_value"] is None and a2["freight_ratio"] is None and a2["same_state_delivery"] == 0
    z = got[("Z", 1)]
    assert z["customer_state"] is None and z["freight_ratio"] is None and z["same_state_delivery"] is None

    of = {r["order_id"]: r for r in facts.build_order_facts(orders, customers, items, payments, reviews).collect()}
    a = of["A"]
    assert (a["n_items"], a["total_price"], a["total_freight"], a["total_payment_value"]) == (3, 70.0, 2.5, 70.3)
    # Dearest line: items 2 and 3 tie at 30.0, the smaller id wins; untranslated keeps the native name.
    assert a["main_category"] == "sem_traducao"
    assert (a["delivery_delay_days"], a["is_late"], a["review_score"], a["customer_state"]) == (2, 1, 2, "SP")
    b = of["B"]
    assert (b["n_items"], b["total_price"], b["total_freight"], b["total_payment_value"]) == (0, None, None, None)
    assert (b["main_category"], b["is_late"], b["review_score"], b["customer_state"]) == (None, None, None, None)


def test_review_import_and_dates(spark):
    reviews = _tables(spark)[3]
    parsed = {r["review_id"] + r["order_id"]: r for r in review_source.parse_review_dates(reviews).collect()}
    assert len(review_source.parse_review_dates(reviews).collect()) == 4
    assert parsed["r2A"]["review_creation_date"] is None
    assert parsed["r3B"]["review_creation_date"] is None and parsed["r3B"]["review_answer_timestamp"] is None
    kept = {r["review_id"]: r for r in review_source.clean_reviews(reviews).collect()}
    # r1's first row (earliest answer) is blank, so r1 is dropped even though a later copy has text.
    assert set(kept) == {"r2", "r3"}
    assert kept["r2"]["review_comment_message"] == "  Ótimo\r\nproduto 😀 "
    assert kept["r3"]["review_creation_date"] is None
    assert kept["r2"]["review_answer_timestamp"] is None


def test_customers_are_joined_to_orders_once(spark, data_root, monkeypatch):
    """Above the broadcast bound, each such join moves all orders and customers between tasks."""
    cat, read = Catalog(spark, f"{data_root}/sf0.001"), []
    raw = cat.raw
    monkeypatch.setattr(cat, "raw", lambda name: read.append(name) or raw(name))
    assert cat.order_facts().count() == cat.current_orders().count()
    assert read.count("shop_customers") == 1
