-- The catalog with each game's five most-voted display tags.
-- uses: merged_votes
WITH lists AS (
    SELECT appid, array_to_string(list(tag ORDER BY votes DESC, tag_pos)[:5], ';') AS voted
    FROM merged_votes GROUP BY appid
)
SELECT games.* REPLACE (coalesce(voted, steamspy_tags) AS steamspy_tags) FROM games LEFT JOIN lists USING (appid)
