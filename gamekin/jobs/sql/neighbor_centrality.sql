-- PageRank over the default lists after 20 steps.
-- uses: default_lists
WITH RECURSIVE size AS (SELECT count(*) AS games FROM content_dataset),
links AS (
    SELECT appid, coalesce(neighbor_id, appid) AS target, 1 / count(*) OVER (PARTITION BY appid) AS part
    FROM content_dataset LEFT JOIN default_lists USING (appid)
    UNION ALL
    SELECT appid, appid, 0 FROM content_dataset
), walk(step, appid, centrality) AS (
    SELECT 0, appid, 1 / games FROM content_dataset, size
    UNION ALL
    SELECT step + 1, target, 0.15 / games + 0.85 * sum(centrality * part)
    FROM walk JOIN links USING (appid), size WHERE step < 20
    GROUP BY step, target, games
)
SELECT appid, centrality FROM walk WHERE step = 20
