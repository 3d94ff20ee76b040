-- Every metric between each request's game and every game.
-- uses: content_matches, pair_scores
SELECT m.*, neighbor_id AS item_id, name, with_description, dot, cosine, euclidean, jaccard
FROM content_matches m JOIN pair_scores p ON p.appid = query_id JOIN content_dataset g ON g.appid = neighbor_id
