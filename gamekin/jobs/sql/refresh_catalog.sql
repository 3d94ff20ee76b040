-- The catalog after all three updates.
-- uses: refresh_ratings, replace_tags, strip_editions
SELECT r.* REPLACE (s.name AS name, t.steamspy_tags AS steamspy_tags)
FROM refresh_ratings r JOIN replace_tags t USING (appid) JOIN strip_editions s USING (appid)
