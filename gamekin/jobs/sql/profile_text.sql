-- The three cleaned fields as one text.
-- uses: clean_metadata
SELECT appid, concat_ws(' ', nullif(name, ''), nullif(developer, ''), nullif(steamspy_tags, '')) AS recommendation_info
FROM clean_metadata
