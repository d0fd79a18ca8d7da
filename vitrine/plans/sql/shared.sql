-- Shared definitions, as common table expressions over the exports: current
-- orders, line and order facts, imported reviews, the forecast panel, delay
-- features and the review index with its searches.
current_orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
),
lines_distinct AS (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM order_lines
),
item_facts AS (
    SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, s.seller_state,
           o.customer_id, c.customer_state, o.order_purchase_timestamp,
           l.price, l.freight_value,
           CAST(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2)) AS DOUBLE) AS total_item_value,
           CAST(CAST(l.price AS DECIMAL(18,2)) - CAST(l.freight_value AS DECIMAL(18,2)) AS DOUBLE) AS estimated_margin,
           CASE WHEN l.price <> 0 THEN l.freight_value / l.price END AS freight_ratio,
           CASE WHEN s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
                THEN CAST(s.seller_state = c.customer_state AS INTEGER) END AS same_state_delivery,
           p.product_category_name, n.product_category_name_english,
           CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days
    FROM lines_distinct l
    LEFT JOIN current_orders o ON o.order_id = l.order_id
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN catalog_products p ON p.product_id = l.product_id
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
    LEFT JOIN sellers s ON s.seller_id = l.seller_id
),
line_rollup AS (
    SELECT order_id, count(*) AS n_items,
           SUM(CAST(price AS DECIMAL(18,2))) AS price_sum,
           SUM(CAST(freight_value AS DECIMAL(18,2))) AS freight_sum
    FROM item_facts GROUP BY order_id
),
main_category AS (
    SELECT order_id, coalesce(product_category_name_english, product_category_name) AS main_category
    FROM item_facts
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id ASC) = 1
),
payment_rollup AS (
    SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS payment_sum
    FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments)
    GROUP BY order_id
),
review_rollup AS (
    SELECT order_id, CAST(min(review_score) AS INTEGER) AS review_score
    FROM order_reviews GROUP BY order_id
),
order_facts AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
           o.order_purchase_timestamp,
           CAST(coalesce(lr.n_items, 0) AS BIGINT) AS n_items,
           CAST(lr.price_sum AS DOUBLE) AS total_price,
           CAST(CASE WHEN lr.n_items IS NOT NULL THEN coalesce(lr.freight_sum, 0) END AS DOUBLE) AS total_freight,
           CAST(pr.payment_sum AS DOUBLE) AS total_payment_value,
           mc.main_category,
           CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days,
           CAST(CASE WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                                    CAST(o.order_delivered_customer_date AS DATE)) > 0 THEN 1
                     WHEN o.order_delivered_customer_date IS NOT NULL THEN 0 END AS INTEGER) AS is_late,
           rr.review_score
    FROM current_orders o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN line_rollup lr ON lr.order_id = o.order_id
    LEFT JOIN main_category mc ON mc.order_id = o.order_id
    LEFT JOIN payment_rollup pr ON pr.order_id = o.order_id
    LEFT JOIN review_rollup rr ON rr.order_id = o.order_id
),
parsed_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND substr(review_creation_date, 1, 4) <> '0000'
                THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
           CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND substr(review_answer_timestamp, 1, 4) <> '0000'
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
    FROM order_reviews
),
first_reviews AS (
    SELECT * FROM parsed_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id
                               ORDER BY review_answer_timestamp ASC NULLS LAST, order_id ASC,
                                        review_comment_message ASC NULLS FIRST) = 1
),
kept_reviews AS (
    SELECT * FROM first_reviews
    WHERE review_comment_message IS NOT NULL
      AND regexp_matches(review_comment_message, '[^\s\p{Z}\x{85}]')
),
window_lines AS (
    SELECT *, coalesce(product_category_name_english, product_category_name, 'Autres') AS category
    FROM item_facts
    WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
      AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
category_counts AS (
    SELECT category, count(*) AS n_lines FROM window_lines GROUP BY category
),
category_groups AS (
    SELECT category, n_lines < CAST(0.005 AS DOUBLE) * (SELECT sum(n_lines) FROM category_counts) AS pooled,
           CASE WHEN n_lines < CAST(0.005 AS DOUBLE) * (SELECT sum(n_lines) FROM category_counts)
                THEN 'Autres' ELSE category END AS category_grouped
    FROM category_counts
),
category_codes AS (
    SELECT CAST(row_number() OVER (ORDER BY category_grouped) - 1 AS INTEGER) AS category_enc, category_grouped
    FROM (SELECT DISTINCT category_grouped FROM category_groups)
),
grouped_lines AS (
    SELECT l.*, g.category_grouped FROM window_lines l JOIN category_groups g ON g.category = l.category
),
panel_monthly AS (
    SELECT category_grouped, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           SUM(CAST(total_item_value AS DECIMAL(18,2))) AS rev
    FROM grouped_lines GROUP BY 1, 2
),
panel_grid AS (
    SELECT category_grouped, category_enc,
           CAST(unnest(generate_series(DATE '2017-01-01', DATE '2018-08-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM category_codes
),
panel AS (
    SELECT g.category_grouped, g.month, CAST(coalesce(m.rev, 0) AS DOUBLE) AS revenue,
           CAST(date_diff('month', DATE '2017-01-01', g.month) AS INTEGER) AS month_index,
           CAST(month(g.month) AS INTEGER) AS month_of_year,
           lag(CAST(coalesce(m.rev, 0) AS DOUBLE), 1) OVER w AS revenue_lag1,
           lag(CAST(coalesce(m.rev, 0) AS DOUBLE), 2) OVER w AS revenue_lag2,
           (lag(CAST(coalesce(m.rev, 0) AS DOUBLE), 1) OVER w + lag(CAST(coalesce(m.rev, 0) AS DOUBLE), 2) OVER w
            + lag(CAST(coalesce(m.rev, 0) AS DOUBLE), 3) OVER w) / 3.0 AS revenue_roll3,
           g.category_enc
    FROM panel_grid g
    LEFT JOIN panel_monthly m ON m.category_grouped = g.category_grouped AND m.month = g.month
    WINDOW w AS (PARTITION BY g.category_grouped ORDER BY g.month)
),
line_features AS (
    SELECT i.order_id, count(DISTINCT i.product_id) AS n_unique_products,
           count(DISTINCT i.seller_id) AS n_unique_sellers,
           CAST(SUM(CASE WHEN i.same_state_delivery = 1 THEN 1 ELSE 0 END) AS DOUBLE)
               / nullif(count(i.same_state_delivery), 0) AS pct_same_state,
           avg(p.product_weight_g) AS avg_product_weight_g, max(p.product_weight_g) AS max_product_weight_g
    FROM item_facts i LEFT JOIN catalog_products p ON p.product_id = i.product_id
    GROUP BY i.order_id
),
payment_features AS (
    SELECT order_id, max(payment_installments) AS n_payment_installments_max,
           max(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END) AS has_voucher
    FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments)
    GROUP BY order_id
),
delay_features AS (
    SELECT o.order_id, o.order_purchase_timestamp, o.total_price, o.total_freight, o.n_items,
           CAST(lf.n_unique_products AS BIGINT) AS n_unique_products,
           CAST(lf.n_unique_sellers AS BIGINT) AS n_unique_sellers,
           lf.pct_same_state, lf.avg_product_weight_g, lf.max_product_weight_g,
           CAST(pf.n_payment_installments_max AS BIGINT) AS n_payment_installments_max,
           CAST(coalesce(pf.has_voucher, 0) AS INTEGER) AS has_voucher,
           o.main_category AS category, o.customer_state,
           CAST(month(o.order_purchase_timestamp) AS INTEGER) AS order_month, o.is_late
    FROM order_facts o
    LEFT JOIN line_features lf ON lf.order_id = o.order_id
    LEFT JOIN payment_features pf ON pf.order_id = o.order_id
),
corpus AS (
    SELECT r.review_id, r.review_comment_message AS text,
           CASE WHEN o.main_category IS NULL OR o.main_category = '' THEN 'inconnue' ELSE o.main_category END AS category,
           CAST(coalesce(r.review_score, 0) AS INTEGER) AS review_score
    FROM kept_reviews r LEFT JOIN order_facts o ON o.order_id = r.order_id
    WHERE r.review_comment_message IS NOT NULL AND r.review_comment_message <> ''
),
review_index AS (
    SELECT c.review_id, c.text, c.category, c.review_score, v.embedding
    FROM corpus c JOIN review_vectors v ON v.review_id = c.review_id
    WHERE v.embedding IS NOT NULL
),
category_candidates AS (
    SELECT DISTINCT q.query_id
    FROM search_requests q JOIN review_index i
      ON i.category = q.category AND (q.max_score IS NULL OR i.review_score <= q.max_score)
),
fallback_requests AS (
    SELECT q.query_id, q.query_vector, q.max_score,
           CASE WHEN q.category IS NOT NULL AND c.query_id IS NULL THEN NULL ELSE q.category END AS category,
           NOT (q.category IS NOT NULL AND c.query_id IS NULL) AS category_matched
    FROM search_requests q LEFT JOIN category_candidates c ON c.query_id = q.query_id
),
fallback_hits AS (
    SELECT q.query_id,
           CAST(row_number() OVER (PARTITION BY q.query_id ORDER BY
                list_reduce(list_transform(range(1, len(q.query_vector) + 1),
                    lambda j: (CAST(q.query_vector[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))
                            * (CAST(q.query_vector[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))),
                    lambda a, b: a + b), i.review_id) AS INTEGER) AS rank,
           i.review_id, i.text, i.category, i.review_score,
           list_reduce(list_transform(range(1, len(q.query_vector) + 1),
               lambda j: (CAST(q.query_vector[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))
                       * (CAST(q.query_vector[j] AS DOUBLE) - CAST(i.embedding[j] AS DOUBLE))),
               lambda a, b: a + b) AS distance,
           q.category_matched
    FROM fallback_requests q JOIN review_index i
      ON (q.category IS NULL OR i.category = q.category)
     AND (q.max_score IS NULL OR i.review_score <= q.max_score)
    QUALIFY rank <= 5
)
