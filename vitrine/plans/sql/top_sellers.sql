WITH g AS (
    SELECT seller_id, seller_state, coalesce(SUM(CAST(total_item_value AS DECIMAL(18,2))), 0) AS rev,
           count(*) AS n_items
    FROM item_facts WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, seller_id ASC NULLS FIRST, seller_state ASC NULLS FIRST) AS INTEGER) AS rank,
       seller_id, substr(seller_id, 1, 8) || '...' AS seller_label, seller_state,
       CAST(round(rev, 2) AS DOUBLE) AS revenue, CAST(n_items AS BIGINT) AS n_items
FROM g ORDER BY rev DESC, seller_id ASC NULLS FIRST, seller_state ASC NULLS FIRST LIMIT 10
