-- The 20 highest Jaccard scores for each request and setting.
-- uses: request_scores
SELECT with_description, query_no, title, query_id, matched_name,
       row_number() OVER (PARTITION BY with_description, query_no ORDER BY jaccard DESC, item_id) AS rank,
       item_id, name, jaccard AS score
FROM request_scores WHERE item_id <> query_id
QUALIFY rank <= 20
