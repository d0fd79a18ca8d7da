WITH scoped AS (
    SELECT * FROM order_facts WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
kpis AS (
    SELECT CAST(coalesce(round(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 2), 0) AS DOUBLE) AS total_gmv,
           CAST(coalesce(round(CAST(100 * SUM(CASE WHEN is_late = 0 THEN 1 ELSE 0 END) AS DECIMAL(38,10)) / nullif(count(*), 0), 1), 0) AS DOUBLE) AS on_time_rate,
           CAST(round(CAST(SUM(review_score) AS DECIMAL(38,10)) / nullif(count(review_score), 0), 2) AS DOUBLE) AS avg_csat,
           CAST(coalesce(round(100 * avg(CASE WHEN total_price <> 0 THEN total_freight / total_price END), 1), 0) AS DOUBLE) AS freight_ratio
    FROM scoped
),
months AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           coalesce(SUM(CAST(total_payment_value AS DECIMAL(18,2))), 0) AS rev,
           count(*) AS n, SUM(CASE WHEN is_late = 0 THEN 1 ELSE 0 END) AS on_time
    FROM scoped GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS pos FROM months),
pair AS (
    SELECT max(CASE WHEN pos = 2 THEN month END) AS m2,
           max(CASE WHEN pos = 1 THEN rev END) AS g1, max(CASE WHEN pos = 2 THEN rev END) AS g2,
           max(CASE WHEN pos = 1 THEN CAST(on_time AS DECIMAL(38,18)) / n END) AS s1,
           max(CASE WHEN pos = 2 THEN CAST(on_time AS DECIMAL(38,18)) / n END) AS s2
    FROM ranked
)
SELECT k.total_gmv, k.on_time_rate, k.avg_csat, k.freight_ratio,
       CAST(CASE WHEN m2 IS NOT NULL AND g2 <> 0 THEN round(CAST((g1 - g2) * 100 AS DECIMAL(38,10)) / g2, 1) END AS DOUBLE) AS revenue_change_pct,
       CAST(CASE WHEN m2 IS NOT NULL THEN round(100 * (s1 - s2), 1) END AS DOUBLE) AS on_time_change_pts
FROM kpis k, pair
