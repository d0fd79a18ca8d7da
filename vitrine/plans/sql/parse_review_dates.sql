SELECT review_id, order_id, review_creation_date, review_answer_timestamp FROM parsed_reviews
