SELECT CAST(coalesce(round(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 2), 0) AS DOUBLE) AS total_gmv,
       CAST(coalesce(round(CAST(100 * SUM(CASE WHEN is_late = 0 THEN 1 ELSE 0 END) AS DECIMAL(38,10)) / nullif(count(*), 0), 1), 0) AS DOUBLE) AS on_time_rate,
       CAST(round(CAST(SUM(review_score) AS DECIMAL(38,10)) / nullif(count(review_score), 0), 2) AS DOUBLE) AS avg_csat,
       CAST(coalesce(round(100 * avg(CASE WHEN total_price <> 0 THEN total_freight / total_price END), 1), 0) AS DOUBLE) AS freight_ratio
FROM order_facts
WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
