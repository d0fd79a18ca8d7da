WITH rated AS (
    SELECT main_category, is_late, delivery_delay_days, review_score FROM order_facts
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00' AND is_late IS NOT NULL AND review_score IS NOT NULL
),
grouped AS (
    SELECT main_category, grouping(main_category) = 1 AS all_orders,
           count(*) FILTER (is_late = 0) AS n_on_time, count(*) FILTER (is_late = 1) AS n_late,
           SUM(review_score) FILTER (is_late = 0) AS on_time_score, SUM(review_score) FILTER (is_late = 1) AS late_score,
           count(DISTINCT delivery_delay_days) > 1 AND count(DISTINCT review_score) > 1 AS varied,
           corr(delivery_delay_days, review_score) AS r
    FROM rated GROUP BY GROUPING SETS ((main_category), ())
)
SELECT main_category, all_orders, CAST(n_on_time AS BIGINT) AS n_on_time, CAST(n_late AS BIGINT) AS n_late,
       CAST(round(on_time_score / nullif(n_on_time, 0), 2) AS DOUBLE) AS avg_score_on_time,
       CAST(round(late_score / nullif(n_late, 0), 2) AS DOUBLE) AS avg_score_late,
       CAST(round((late_score * n_on_time - on_time_score * n_late) / nullif(n_late * n_on_time, 0), 2) AS DOUBLE) AS score_gap,
       CASE WHEN varied THEN round(r, 3) END AS correlation
FROM grouped
