WITH g AS (
    SELECT product_category_name AS category,
           coalesce(SUM(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                             THEN CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) END), 0) AS rev
    FROM item_facts GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, category ASC NULLS FIRST) AS INTEGER) AS rank,
       category, CAST(round(rev, 2) AS DOUBLE) AS revenue
FROM g ORDER BY rev DESC, category ASC NULLS FIRST LIMIT 10
