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
),
revenue AS (
    SELECT c.week, CAST(coalesce(w.rev, 0) AS DOUBLE) AS revenue, CAST(coalesce(w.n, 0) AS BIGINT) AS n_orders
    FROM calendar c LEFT JOIN weeks w ON w.week = c.week
    WHERE c.week > c.lo AND c.week < c.hi
),
supply AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week,
           CAST(count(DISTINCT seller_id) AS BIGINT) AS n_active_sellers,
           CAST(count(DISTINCT product_id) AS BIGINT) AS n_active_products
    FROM item_facts
    WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
      AND order_purchase_timestamp <= TIMESTAMP '2018-08-31 00:00:00'
    GROUP BY 1
),
d AS (
    SELECT r.week, r.revenue, r.n_orders, s.n_active_sellers, s.n_active_products
    FROM revenue r LEFT JOIN supply s ON s.week = r.week
),
f AS (
    SELECT week, revenue, n_orders,
           CAST(row_number() OVER w - 1 AS INTEGER) AS week_index,
           CAST(weekofyear(week) AS INTEGER) AS week_of_year,
           lag(revenue, 1) OVER w AS revenue_lag1, lag(revenue, 4) OVER w AS revenue_lag4,
           (lag(revenue, 1) OVER w + lag(revenue, 2) OVER w + lag(revenue, 3) OVER w
            + lag(revenue, 4) OVER w) / 4.0 AS revenue_roll4,
           lag(n_orders, 1) OVER w AS n_orders_lag1,
           CAST(month(week) AS INTEGER) AS month,
           CAST(CASE WHEN month(week) = 11 THEN 1 ELSE 0 END AS INTEGER) AS is_black_friday_period,
           n_active_sellers, n_active_products,
           lag(n_active_sellers, 1) OVER w AS n_active_sellers_lag1,
           lag(n_active_products, 1) OVER w AS n_active_products_lag1
    FROM d WINDOW w AS (ORDER BY week)
)
SELECT * FROM f
WHERE revenue_lag1 IS NOT NULL AND revenue_lag4 IS NOT NULL AND revenue_roll4 IS NOT NULL
  AND n_orders_lag1 IS NOT NULL AND n_active_sellers IS NOT NULL AND n_active_products IS NOT NULL
  AND n_active_sellers_lag1 IS NOT NULL AND n_active_products_lag1 IS NOT NULL
