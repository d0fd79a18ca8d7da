"""Declared schemas of the marketplace exports.

Reading with a declared schema avoids inference passes over large inputs and
pins every type.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, FloatType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

EXPORT_SCHEMAS: dict[str, StructType] = {
    "category_names": _s(("product_category_name", S), ("product_category_name_english", S)),
    "sellers": _s(("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
                  ("seller_state", S)),
    "catalog_products": _s(("product_id", S), ("product_category_name", S),
                           ("product_name_lenght", L), ("product_description_lenght", L),
                           ("product_photos_qty", L), ("product_weight_g", D),
                           ("product_length_cm", D), ("product_height_cm", D),
                           ("product_width_cm", D)),
    "shop_customers": _s(("customer_id", S), ("customer_unique_id", S),
                         ("customer_zip_code_prefix", L), ("customer_city", S),
                         ("customer_state", S)),
    "shop_orders": _s(("order_id", S), ("customer_id", S), ("order_status", S),
                      ("order_purchase_timestamp", T), ("order_approved_at", T),
                      ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
                      ("order_estimated_delivery_date", T), ("extracted_at", T)),
    "order_lines": _s(("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
                      ("shipping_limit_date", T), ("price", D), ("freight_value", D)),
    "order_payments": _s(("order_id", S), ("payment_sequential", L), ("payment_type", S),
                         ("payment_installments", L), ("payment_value", D)),
    "order_reviews": _s(("review_id", S), ("order_id", S), ("review_score", L),
                        ("review_comment_title", S), ("review_comment_message", S),
                        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "review_vectors": _s(("review_id", S), ("embedding", ArrayType(FloatType()))),
    "search_requests": _s(("query_id", L), ("asked_at", T), ("query_text", S), ("category", S),
                          ("max_score", L), ("query_vector", ArrayType(FloatType()))),
}

# The raw exports that load_exports stores.
LOADED_EXPORTS = ["shop_orders", "order_lines", "order_payments", "shop_customers",
                  "catalog_products", "sellers", "category_names"]
