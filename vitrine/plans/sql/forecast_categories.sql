SELECT category_enc, category_grouped FROM category_codes ORDER BY category_enc
