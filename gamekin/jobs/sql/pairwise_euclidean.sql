-- Pairs at a distance of 2 or less.
-- uses: pair_scores
SELECT with_description, appid AS appid_a, neighbor_id AS appid_b, euclidean AS score
FROM pair_scores WHERE appid < neighbor_id AND euclidean <= 2
