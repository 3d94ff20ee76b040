-- The 20 games with the greatest summed dot product for each list.
-- uses: content_matches, pair_scores
WITH chosen AS (SELECT DISTINCT list_id, query_id AS appid FROM content_matches JOIN title_requests USING (query_no)),
scores AS (
    SELECT list_id, count(*) AS chosen_games, neighbor_id AS item_id, sum(dot) AS score
    FROM chosen JOIN pair_scores USING (appid) WHERE NOT with_description
    GROUP BY list_id, neighbor_id HAVING bool_and(appid <> neighbor_id)
)
SELECT list_id, chosen_games, row_number() OVER (PARTITION BY list_id ORDER BY score DESC, item_id) AS rank,
       item_id, name, score
FROM scores JOIN content_dataset ON appid = item_id
QUALIFY rank <= 20
