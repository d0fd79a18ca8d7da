WITH weeks AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week,
           coalesce(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 0) AS rev, count(*) AS n
    FROM order_facts
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
    GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY week DESC) - 1 AS k FROM weeks),
grid AS (SELECT CAST(range AS INTEGER) AS weeks_ago FROM range(0, 105))
SELECT g.weeks_ago, r.week, CAST(coalesce(round(r.rev, 2), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_orders
FROM grid g LEFT JOIN ranked r ON r.k = g.weeks_ago
ORDER BY g.weeks_ago
