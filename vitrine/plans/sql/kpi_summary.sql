SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(round(coalesce(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 0), 2) AS DOUBLE) AS total_revenue,
       CAST(CASE WHEN count(*) > 0
                 THEN round(CAST(coalesce(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 0) AS DECIMAL(38,10)) / count(*), 2)
                 ELSE 0 END AS DOUBLE) AS avg_order_value
FROM order_facts
