WITH lines AS (
    SELECT i.product_category_name AS category, i.estimated_margin, i.freight_ratio,
           i.delivery_delay_days, o.review_score
    FROM item_facts i LEFT JOIN order_facts o ON o.order_id = i.order_id
    WHERE i.order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
      AND i.product_category_name IS NOT NULL
),
g AS (
    SELECT category, count(*) AS volume,
           round(CAST(SUM(CAST(estimated_margin AS DECIMAL(18,2))) AS DECIMAL(38,10)) / nullif(count(estimated_margin), 0), 2) AS avg_margin,
           round(100 * avg(freight_ratio), 1) AS freight_ratio_pct,
           round(CAST(SUM(delivery_delay_days) AS DECIMAL(38,10)) / nullif(count(delivery_delay_days), 0), 1) AS avg_delay_days,
           round(CAST(100 * SUM(CASE WHEN review_score IS NULL OR review_score <= 2 THEN 1 ELSE 0 END) AS DECIMAL(38,10)) / count(*), 1) AS bad_reviews_pct
    FROM lines GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, category ASC) AS INTEGER) AS rank, category,
       CAST(volume AS BIGINT) AS volume, CAST(avg_margin AS DOUBLE) AS avg_margin,
       CAST(freight_ratio_pct AS DOUBLE) AS freight_ratio_pct, CAST(avg_delay_days AS DOUBLE) AS avg_delay_days,
       CAST(bad_reviews_pct AS DOUBLE) AS bad_reviews_pct
FROM g ORDER BY volume DESC, category ASC LIMIT 15
