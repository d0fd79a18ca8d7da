WITH known AS (SELECT customer_state, is_late FROM order_facts WHERE is_late IS NOT NULL),
by_state AS (SELECT customer_state, avg(is_late) AS p FROM known GROUP BY 1),
batch AS (
    SELECT o.order_id, f.customer_state
    FROM current_orders o LEFT JOIN order_facts f ON f.order_id = o.order_id
    WHERE o.order_delivered_customer_date IS NULL AND o.order_status NOT IN ('canceled', 'unavailable')
),
scored AS (
    SELECT b.customer_state, coalesce(s.p, (SELECT avg(is_late) FROM known)) AS p
    FROM batch b LEFT JOIN by_state s ON s.customer_state = b.customer_state
),
agg AS (
    SELECT customer_state, count(*) AS n, sum(p) AS mean_late, sqrt(sum(p * (1.0 - p))) AS sd_late
    FROM scored GROUP BY customer_state
)
SELECT customer_state, CAST(n AS BIGINT) AS n_orders_in_batch, mean_late, sd_late,
       CAST(least(greatest(floor(mean_late - 1.2815515655446004 * sd_late), 0), n) AS BIGINT) AS p10,
       CAST(least(greatest(floor(mean_late), 0), n) AS BIGINT) AS median,
       CAST(least(greatest(floor(mean_late + 1.2815515655446004 * sd_late), 0), n) AS BIGINT) AS p90
FROM agg
