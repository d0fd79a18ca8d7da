WITH weeks AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week,
           coalesce(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 0) AS rev, count(*) AS n
    FROM order_facts
    WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
      AND order_purchase_timestamp <= TIMESTAMP '2018-08-31 00:00:00'
    GROUP BY 1
),
bounds AS (SELECT min(week) AS lo, max(week) AS hi FROM weeks),
calendar AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week, lo, hi
    FROM bounds WHERE lo IS NOT NULL
)
SELECT c.week, CAST(coalesce(w.rev, 0) AS DOUBLE) AS revenue, CAST(coalesce(w.n, 0) AS BIGINT) AS n_orders
FROM calendar c LEFT JOIN weeks w ON w.week = c.week
WHERE c.week > c.lo AND c.week < c.hi
