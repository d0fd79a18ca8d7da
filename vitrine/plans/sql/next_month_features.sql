WITH last AS (
    SELECT * FROM panel
    QUALIFY row_number() OVER (PARTITION BY category_grouped ORDER BY month DESC) = 1
)
SELECT category_grouped, month AS last_known_month,
       CAST(month + INTERVAL 1 MONTH AS DATE) AS month,
       CAST(month_index + 1 AS INTEGER) AS month_index,
       CAST(month(month + INTERVAL 1 MONTH) AS INTEGER) AS month_of_year,
       category_enc, revenue AS revenue_lag1, revenue_lag1 AS revenue_lag2,
       (revenue + revenue_lag1 + revenue_lag2) / 3.0 AS revenue_roll3
FROM last
