-- One entry for the games that chains of an equal title key and a shared studio connect, with their votes pooled.
-- uses: stripped_words, strip_editions
WITH RECURSIVE credits AS (
    SELECT appid, words, unnest(string_split(developer, ';')) AS studio
    FROM games JOIN stripped_words USING (appid) WHERE len(words) > 0
), links AS (
    SELECT a.appid, b.appid AS other FROM credits a JOIN credits b USING (words, studio) WHERE studio != ''
), reached(appid, relative) AS (
    SELECT appid, appid FROM games
    UNION
    SELECT other, relative FROM reached JOIN links USING (appid) WHERE relative < other
), pooled AS (
    SELECT entry AS appid, sum(positive_ratings)::BIGINT AS positive, sum(negative_ratings)::BIGINT AS negative,
           count(*) AS editions
    FROM games JOIN (SELECT appid, min(relative) AS entry FROM reached GROUP BY appid) USING (appid)
    GROUP BY entry
)
SELECT g.* REPLACE (s.name AS name, positive AS positive_ratings, negative AS negative_ratings), editions
FROM games g JOIN pooled USING (appid) JOIN strip_editions s USING (appid)
