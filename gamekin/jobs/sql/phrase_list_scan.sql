-- Each name's winning phrase with its line number.
-- uses: winning_phrases
SELECT appid, (SELECT count(*) FROM edition_phrases e WHERE e.priority <= w.priority) AS priority, phrase
FROM winning_phrases w
