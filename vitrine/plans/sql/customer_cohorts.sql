WITH bought AS (
    SELECT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           SUM(coalesce(CAST(total_payment_value AS DECIMAL(18,2)), 0)) AS revenue
    FROM order_facts
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00' AND customer_unique_id IS NOT NULL
    GROUP BY ALL
),
dated AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM bought),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n_active, SUM(revenue) AS revenue
    FROM dated GROUP BY ALL
),
grid AS (
    SELECT cohort_month, n_active AS n_customers,
           unnest(range(0, date_diff('month', cohort_month, DATE '2018-08-01') + 1)) AS months_since
    FROM active WHERE months_since = 0
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, n_customers, coalesce(n_active, 0) AS n_active,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue, CAST(100.0 AS DOUBLE) * coalesce(n_active, 0) / n_customers AS retention_pct,
       CAST(SUM(coalesce(revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE) / n_customers AS value_to_date
FROM grid LEFT JOIN active USING (cohort_month, months_since)
