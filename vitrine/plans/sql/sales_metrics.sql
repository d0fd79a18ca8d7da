SELECT CAST(round(coalesce(SUM(CAST(estimated_margin AS DECIMAL(18,2))), 0), 2) AS DOUBLE) AS total_margin,
       CAST(CASE WHEN coalesce(SUM(CAST(price AS DECIMAL(18,2))), 0) > 0 AND avg(freight_ratio) IS NOT NULL
                 THEN round(100 * avg(freight_ratio), 1) ELSE 0 END AS DOUBLE) AS freight_ratio,
       CAST(coalesce(round(CAST(100 * SUM(same_state_delivery) AS DECIMAL(38,10)) / nullif(count(same_state_delivery), 0), 1), 0) AS DOUBLE) AS same_state_ratio
FROM item_facts
WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
