-- The merged catalog, refreshed under the original catalog's tag mapping, with each game's place in the datasets.
-- uses: catalog_upsert, merged_votes
WITH lists AS (
    SELECT appid, array_to_string(list(tag ORDER BY votes DESC, tag_pos)[:5], ';') AS voted
    FROM merged_votes GROUP BY appid
), released AS (
    WITH games AS (SELECT * FROM catalog_upsert)
    SELECT r.* REPLACE (s.name AS name, coalesce(voted, r.steamspy_tags) AS steamspy_tags)
    FROM ($refresh_ratings) r JOIN ($strip_editions) s USING (appid) LEFT JOIN lists USING (appid)
)
SELECT r.* EXCLUDE (outcome), outcome = 'inserted' AS is_new, content_status, rating_status
FROM released r JOIN (WITH games AS (SELECT * FROM released) SELECT * FROM ($dataset_exclusions)) USING (appid)
