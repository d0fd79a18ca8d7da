WITH checks AS (
    SELECT order_id,
           list_filter([CASE WHEN total_price IS NULL THEN 'total_price' END,
                        CASE WHEN total_freight IS NULL THEN 'total_freight' END,
                        CASE WHEN n_items IS NULL THEN 'n_items' END,
                        CASE WHEN n_unique_products IS NULL THEN 'n_unique_products' END,
                        CASE WHEN n_unique_sellers IS NULL THEN 'n_unique_sellers' END,
                        CASE WHEN pct_same_state IS NULL THEN 'pct_same_state' END,
                        CASE WHEN avg_product_weight_g IS NULL THEN 'avg_product_weight_g' END,
                        CASE WHEN max_product_weight_g IS NULL THEN 'max_product_weight_g' END,
                        CASE WHEN n_payment_installments_max IS NULL THEN 'n_payment_installments_max' END,
                        CASE WHEN has_voucher IS NULL THEN 'has_voucher' END,
                        CASE WHEN category IS NULL THEN 'category' END,
                        CASE WHEN customer_state IS NULL THEN 'customer_state' END,
                        CASE WHEN order_month IS NULL THEN 'order_month' END],
                       lambda x: x IS NOT NULL) AS errors
    FROM delay_features
)
SELECT order_id, len(errors) = 0 AS valid, errors FROM checks
