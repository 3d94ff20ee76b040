-- Pairs that share three fifths of their features.
-- uses: pair_scores
SELECT with_description, appid AS appid_a, neighbor_id AS appid_b, shared_features,
       shared_features / all_features AS score
FROM pair_scores WHERE appid < neighbor_id AND shared_features > 0 AND 5 * shared_features >= 3 * all_features
