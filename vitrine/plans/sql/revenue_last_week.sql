WITH weeks AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week,
           coalesce(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 0) AS rev, count(*) AS n
    FROM order_facts
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
    GROUP BY 1
),
last AS (SELECT * FROM weeks ORDER BY week DESC LIMIT 1)
SELECT l.week, CAST(coalesce(round(l.rev, 2), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_orders
FROM (SELECT 1 AS one) d LEFT JOIN last l ON true
