WITH g AS (
    SELECT customer_state AS state, coalesce(SUM(CAST(total_item_value AS DECIMAL(18,2))), 0) AS rev
    FROM item_facts WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, CAST(round(rev, 2) AS DOUBLE) AS revenue
FROM g ORDER BY rev DESC, state ASC NULLS FIRST LIMIT 10
