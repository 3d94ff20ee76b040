-- The fewest links of the default lists from a requested game.
-- uses: default_lists, content_matches
WITH RECURSIVE reached(appid, hops, start_id) USING KEY (appid) AS (
    SELECT DISTINCT query_id, 0::BIGINT, query_id FROM content_matches
    UNION ALL
    SELECT neighbor_id, min(hops) + 1, min(start_id)
    FROM reached JOIN default_lists USING (appid)
    WHERE neighbor_id NOT IN (SELECT appid FROM recurring.reached)
    GROUP BY neighbor_id
)
SELECT appid, hops, start_id FROM content_dataset LEFT JOIN reached USING (appid)
