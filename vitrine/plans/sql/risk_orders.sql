SELECT CAST(row_number() OVER (ORDER BY delivery_delay_days DESC, order_id ASC) AS INTEGER) AS rank,
       order_id, customer_state, main_category AS product_category_name,
       CAST(round(CAST(total_price AS DECIMAL(18,2)), 2) AS DOUBLE) AS price,
       CAST(round(CAST(total_freight AS DECIMAL(18,2)), 2) AS DOUBLE) AS freight_value,
       delivery_delay_days AS delay_days, review_score
FROM order_facts
WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00' AND is_late = 1
ORDER BY delivery_delay_days DESC, order_id ASC
LIMIT 50
