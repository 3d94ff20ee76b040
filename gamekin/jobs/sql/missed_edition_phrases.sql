-- The edition wordings left after stripping.
-- uses: stripped_words
SELECT word || ' edition' AS candidate, count(DISTINCT appid) AS game_count, min(appid) AS first_appid
FROM (SELECT appid, unnest(words) AS word, unnest(words[2:]) AS next_word FROM stripped_words)
WHERE next_word = 'edition'
GROUP BY word
