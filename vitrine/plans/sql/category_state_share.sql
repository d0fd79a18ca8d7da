WITH pairs AS (
    SELECT category_grouped, customer_state,
           coalesce(SUM(CAST(total_item_value AS DECIMAL(18,2))), 0) AS rev
    FROM grouped_lines WHERE customer_state IS NOT NULL
    GROUP BY 1, 2
),
t AS (SELECT *, SUM(rev) OVER (PARTITION BY category_grouped) AS group_rev FROM pairs)
SELECT category_grouped, customer_state, CAST(rev AS DOUBLE) / CAST(group_rev AS DOUBLE) AS state_share
FROM t WHERE group_rev <> 0
