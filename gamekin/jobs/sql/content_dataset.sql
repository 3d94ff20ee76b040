-- The English games with a usable description.
-- uses: drop_null_text, flatten_delimited, profile_text
SELECT appid, name, f.developer, f.steamspy_tags, positive_ratings, negative_ratings,
       clean_text AS about_the_game, recommendation_info
FROM games JOIN drop_null_text USING (appid) JOIN flatten_delimited f USING (appid) JOIN profile_text USING (appid)
WHERE english = 1
