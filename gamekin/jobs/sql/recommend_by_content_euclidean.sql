-- The 20 least distances of metadata for each request.
-- uses: request_scores
SELECT query_no, title, query_id, matched_name,
       row_number() OVER (PARTITION BY query_no ORDER BY euclidean, item_id) AS rank, item_id, name, euclidean AS score
FROM request_scores WHERE NOT with_description AND item_id <> query_id
QUALIFY rank <= 20
