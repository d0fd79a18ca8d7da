WITH train AS (
    SELECT * FROM delay_features
    WHERE total_price IS NOT NULL AND total_freight IS NOT NULL AND n_items IS NOT NULL
      AND n_unique_products IS NOT NULL AND n_unique_sellers IS NOT NULL AND pct_same_state IS NOT NULL
      AND avg_product_weight_g IS NOT NULL AND max_product_weight_g IS NOT NULL
      AND n_payment_installments_max IS NOT NULL AND has_voucher IS NOT NULL AND category IS NOT NULL
      AND customer_state IS NOT NULL AND order_month IS NOT NULL
      AND is_late IS NOT NULL AND order_purchase_timestamp < TIMESTAMP '2018-05-01 00:00:00'
),
cat_codes AS (
    SELECT category AS label, row_number() OVER (ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT category FROM train)
),
state_codes AS (
    SELECT customer_state AS label, row_number() OVER (ORDER BY customer_state) - 1 AS code
    FROM (SELECT DISTINCT customer_state FROM train)
)
SELECT d.order_id, d.category, CAST(coalesce(c.code, 0) AS INTEGER) AS category_enc,
       d.customer_state, CAST(coalesce(s.code, 0) AS INTEGER) AS state_enc
FROM delay_features d
LEFT JOIN cat_codes c ON c.label = d.category
LEFT JOIN state_codes s ON s.label = d.customer_state
