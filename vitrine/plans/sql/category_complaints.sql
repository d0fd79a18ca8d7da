WITH low AS (SELECT embedding FROM review_index WHERE review_score IN (1, 2) AND embedding IS NOT NULL),
components AS (
    SELECT j, SUM(CAST(embedding[j] AS DOUBLE)) AS s
    FROM low, range(1, 33) AS t(j) GROUP BY j
),
probe AS (
    SELECT list(s / (SELECT sqrt(sum(s * s)) FROM components) ORDER BY j) AS v FROM components
),
cats AS (SELECT DISTINCT category FROM review_index),
matched AS (
    SELECT DISTINCT c.category FROM cats c
    JOIN review_index i ON i.category = c.category AND i.review_score <= 2
),
requests AS (
    SELECT c.category AS asked, m.category AS category, m.category IS NOT NULL AS category_matched,
           (SELECT v FROM probe) AS query_vector
    FROM cats c LEFT JOIN matched m ON m.category = c.category
),
hits AS (
    SELECT r.asked, r.category_matched, i.text,
           row_number() OVER (PARTITION BY r.asked ORDER BY
               list_reduce(list_transform(range(1, len(r.query_vector) + 1),
                   lambda j: (CAST(r.query_vector[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))
                           * (CAST(r.query_vector[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))),
                   lambda a, b: a + b), i.review_id) AS rank
    FROM requests r JOIN review_index i
      ON (r.category IS NULL OR i.category = r.category) AND i.review_score <= 2
    QUALIFY rank <= 8
)
SELECT c.category, count(h.text) > 0 AS found,
       coalesce(bool_and(h.category_matched), true) AS category_matched,
       coalesce(list(h.text ORDER BY h.rank) FILTER (WHERE h.text IS NOT NULL), []) AS reviews
FROM cats c LEFT JOIN hits h ON h.asked = c.category
GROUP BY c.category
