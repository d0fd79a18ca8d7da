WITH paid AS (
    SELECT abs(CAST(total_payment_value AS DECIMAL(18,2)) - CAST(total_price AS DECIMAL(18,2)) - coalesce(CAST(total_freight AS DECIMAL(18,2)), 0)) AS difference
    FROM order_facts WHERE n_items > 0 AND total_payment_value IS NOT NULL
)
SELECT 'line_without_order' AS check_name, count(*) AS n_records, count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS n_bad FROM order_lines
UNION ALL SELECT 'payment_without_order', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_payments
UNION ALL SELECT 'review_without_order', count(*), count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) FROM order_reviews
UNION ALL SELECT 'line_without_product', count(*), count(*) FILTER (product_id NOT IN (SELECT product_id FROM catalog_products)) FROM order_lines
UNION ALL SELECT 'line_without_seller', count(*), count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM sellers)) FROM order_lines
UNION ALL SELECT 'order_without_customer', count(*), count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM shop_customers)) FROM shop_orders
UNION ALL SELECT 'category_without_translation', count(*), count(*) FILTER (product_category_name NOT IN (SELECT product_category_name FROM category_names))
    FROM catalog_products WHERE product_category_name IS NOT NULL
UNION ALL SELECT 'delivered_before_purchase', count(*), count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
    FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL
UNION ALL SELECT 'invalid_review_date', count(*), count(*) FILTER (NOT regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    OR review_creation_date LIKE '0000%' OR try_cast(review_creation_date AS TIMESTAMP) IS NULL) FROM order_reviews
UNION ALL SELECT 'payment_mismatch', count(*), count(*) FILTER (difference > 0.05) FROM paid
UNION ALL SELECT 'repeated_line', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
UNION ALL SELECT 'repeated_payment', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) FROM order_payments
UNION ALL SELECT 'repeated_review', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) FROM order_reviews
