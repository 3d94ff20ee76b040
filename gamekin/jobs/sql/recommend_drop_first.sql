-- Places 2 to 21 among all games, the requested one included.
-- uses: request_scores
SELECT query_no, title, query_id, matched_name,
       row_number() OVER (PARTITION BY query_no ORDER BY dot DESC, item_id) - 1 AS rank, item_id, name, dot AS score
FROM request_scores WHERE NOT with_description
QUALIFY rank BETWEEN 1 AND 20
