WITH g AS (SELECT customer_state AS state, count(*) AS n FROM shop_customers GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, state ASC) AS INTEGER) AS rank, state,
       CAST(n AS BIGINT) AS total_customers,
       CAST(round(CAST(100 * n AS DECIMAL(38,10)) / (SELECT count(*) FROM shop_customers), 1) AS DOUBLE) AS percentage
FROM g ORDER BY n DESC, state ASC LIMIT 10
