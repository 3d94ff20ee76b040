-- How often each game is listed.
-- uses: similarity_index
SELECT m.metric, g.appid, count(rank) AS times_listed, count(*) FILTER (rank = 1) AS times_first, min(rank) AS best_rank
FROM content_dataset g CROSS JOIN (VALUES ('dot'), ('euclidean')) m(metric)
LEFT JOIN (SELECT *
FROM similarity_index WHERE NOT with_description) i ON i.metric = m.metric AND i.neighbor_id = g.appid
GROUP BY m.metric, g.appid
