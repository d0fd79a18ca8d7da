SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS n_active_sellers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_active_products
FROM item_facts
WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
  AND order_purchase_timestamp <= TIMESTAMP '2018-08-31 00:00:00'
GROUP BY 1
