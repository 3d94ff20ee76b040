-- Each game's 20 closest games by cosine.
-- uses: pair_scores
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY cosine DESC, neighbor_id) AS rank, neighbor_id,
       cosine AS score
FROM pair_scores WHERE with_description AND appid <> neighbor_id
QUALIFY rank <= 20
