-- The 20 most similar well-voted games, best rated first.
-- uses: request_scores, rating_dataset
WITH closest AS (
    SELECT query_no, query_id, item_id, s.name, dot AS score, rating_percentage
    FROM request_scores s JOIN rating_dataset ON appid = item_id
    WHERE with_description AND item_id <> query_id
    QUALIFY row_number() OVER (PARTITION BY query_no ORDER BY dot DESC, item_id) <= 20
)
SELECT query_no, query_id, row_number() OVER (PARTITION BY query_no ORDER BY rating_percentage DESC, item_id) AS rank,
       item_id, name, score, rating_percentage
FROM closest
