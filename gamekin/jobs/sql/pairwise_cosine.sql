-- Pairs with a cosine of 0.8 or more.
-- uses: pair_scores
SELECT with_description, appid AS appid_a, neighbor_id AS appid_b, cosine AS score
FROM pair_scores WHERE appid < neighbor_id AND cosine >= 0.8
