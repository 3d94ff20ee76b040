-- The catalog without each name's winning phrase.
-- uses: winning_phrases
SELECT games.* REPLACE (coalesce(replace(name, phrase, ''), name) AS name)
FROM games LEFT JOIN winning_phrases USING (appid)
