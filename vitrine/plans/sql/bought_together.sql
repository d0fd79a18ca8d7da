WITH bought AS (
    SELECT DISTINCT customer_unique_id, product_id
    FROM order_lines JOIN current_orders USING (order_id) JOIN shop_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS n_people
    FROM bought a JOIN bought b ON b.customer_unique_id = a.customer_unique_id AND b.product_id <> a.product_id
    GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
    SELECT p.*, CAST(n_people AS DOUBLE) / (a.n + b.n - n_people) AS similarity
    FROM pairs p JOIN buyers a USING (product_id) JOIN buyers b ON b.product_id = related_product_id
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, n_people DESC, related_product_id) AS INTEGER) AS rank,
       related_product_id, n_people, similarity
FROM scored
QUALIFY rank <= 5
