WITH requests AS (SELECT DISTINCT category FROM search_requests WHERE category IS NOT NULL),
known AS (SELECT DISTINCT category_grouped FROM category_groups),
resolved AS (
    SELECT r.category,
           CASE WHEN p.category IS NOT NULL THEN 'Autres'
                WHEN k.category_grouped IS NOT NULL THEN r.category
                WHEN EXISTS (SELECT 1 FROM known WHERE category_grouped = 'Autres') THEN 'Autres'
           END AS category_grouped
    FROM requests r
    LEFT JOIN (SELECT category FROM category_groups WHERE pooled) p ON p.category = r.category
    LEFT JOIN known k ON k.category_grouped = r.category
)
SELECT category, category_grouped, category_grouped IS NOT NULL AS resolved FROM resolved
