-- The games whose stripped names have the same words.
-- uses: stripped_words
SELECT appid, name, array_to_string(words, ' ') AS title_key, count(*) OVER same AS group_size,
       min(appid) OVER same AS first_appid
FROM games JOIN stripped_words USING (appid) WHERE len(words) > 0
WINDOW same AS (PARTITION BY words)
QUALIFY group_size > 1
