WITH per_request AS (
    SELECT query_id,
           string_agg(CAST(rank AS VARCHAR) || '. "' || text || '"' || chr(10), '' ORDER BY rank) AS lines,
           min(CAST(category_matched AS INTEGER)) AS matched
    FROM fallback_hits GROUP BY query_id
)
SELECT r.query_id,
       CASE WHEN p.query_id IS NULL THEN 'No relevant customer reviews found.'
            ELSE chr(10) || 'Reviews found for ''' || r.query_text || ''''
                 || CASE WHEN p.matched = 0
                         THEN ' (no reviews found specifically for category ''' || r.category
                              || ''' -- showing reviews across all categories)'
                         ELSE '' END
                 || ':' || chr(10) || p.lines
       END AS digest
FROM search_requests r LEFT JOIN per_request p ON p.query_id = r.query_id
