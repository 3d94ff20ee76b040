-- Each request's closest shares.
-- uses: rating_matches, rating_neighbors, as_percent
SELECT m.*, rank, neighbor_id AS item_id, name, distance AS score, ours.percent AS query_percent, theirs.percent
FROM rating_matches m JOIN rating_neighbors n ON n.appid = query_id JOIN games g ON g.appid = neighbor_id
JOIN as_percent ours ON ours.appid = query_id JOIN as_percent theirs ON theirs.appid = neighbor_id
