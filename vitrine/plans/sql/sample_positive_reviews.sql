WITH cats AS (
    SELECT DISTINCT order_id, product_category_name_english AS category
    FROM item_facts WHERE product_category_name_english IS NOT NULL
),
candidates AS (
    SELECT DISTINCT c.category, r.review_comment_message AS review_text
    FROM kept_reviews r JOIN cats c ON c.order_id = r.order_id
    WHERE r.review_score >= 4
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY md5('0:' || review_text), review_text) AS INTEGER) AS rank,
       review_text
FROM candidates
QUALIFY rank <= 3
