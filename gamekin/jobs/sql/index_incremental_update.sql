-- The default lists of the merged catalog, against those of the original one.
-- uses: catalog_upsert, default_lists
SELECT after.*, (after.neighbor_id, after.score) IS DISTINCT FROM (before.neighbor_id, before.score) AS changed
FROM (WITH games AS (SELECT * FROM catalog_upsert) SELECT * FROM ($default_lists)) after
LEFT JOIN default_lists before USING (appid, rank)
