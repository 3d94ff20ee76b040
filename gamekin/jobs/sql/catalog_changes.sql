-- The values that a refresh changes.
-- uses: refresh_catalog
WITH cells AS (
    SELECT appid, unnest(['name', 'steamspy_tags', 'positive_ratings', 'negative_ratings']) AS column_name,
           unnest([g.name, g.steamspy_tags, g.positive_ratings::VARCHAR, g.negative_ratings::VARCHAR]) AS old_value,
           unnest([r.name, r.steamspy_tags, r.positive_ratings::VARCHAR, r.negative_ratings::VARCHAR]) AS new_value
    FROM games g JOIN refresh_catalog r USING (appid)
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
