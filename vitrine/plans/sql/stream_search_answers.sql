SELECT query_id, rank, review_id, text, category, review_score, distance, category_matched
FROM fallback_hits
