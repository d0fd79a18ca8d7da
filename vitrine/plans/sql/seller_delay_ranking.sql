WITH per_seller AS (
    SELECT seller_id, max(seller_state) AS seller_state, count(*) AS n_orders, SUM(is_late) AS n_late
    FROM (SELECT DISTINCT seller_id, seller_state, order_id FROM item_facts WHERE seller_id IS NOT NULL) l
    JOIN order_facts o ON o.order_id = l.order_id
    WHERE o.order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00' AND o.is_late IS NOT NULL
    GROUP BY seller_id HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY n_late / n_orders DESC, n_late DESC, seller_id) AS INTEGER) AS rank,
       seller_id, seller_state, CAST(n_orders AS BIGINT) AS n_orders, CAST(n_late AS BIGINT) AS n_late,
       CAST(round(CAST(100 * n_late AS DECIMAL(38,10)) / n_orders, 1) AS DOUBLE) AS late_order_pct
FROM per_seller
