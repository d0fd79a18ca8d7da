WITH lines AS (
    SELECT CAST(year(order_purchase_timestamp) + CASE WHEN month(order_purchase_timestamp) = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
           CASE WHEN month(order_purchase_timestamp) IN (12, 1, 2) THEN 'Été'
                WHEN month(order_purchase_timestamp) IN (3, 4, 5) THEN 'Automne'
                WHEN month(order_purchase_timestamp) IN (6, 7, 8) THEN 'Hiver'
                ELSE 'Printemps' END AS season,
           product_category_name_english AS category, total_item_value
    FROM item_facts
    WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
      AND product_category_name_english IS NOT NULL
),
g AS (
    SELECT season_year, season, category, coalesce(SUM(CAST(total_item_value AS DECIMAL(18,2))), 0) AS rev
    FROM lines GROUP BY 1, 2, 3
)
SELECT season || ' ' || CAST(season_year AS VARCHAR) AS label, season_year, season, category,
       CAST(round(rev, 2) AS DOUBLE) AS revenue
FROM g
QUALIFY row_number() OVER (PARTITION BY season_year, season ORDER BY rev DESC, category ASC) = 1
