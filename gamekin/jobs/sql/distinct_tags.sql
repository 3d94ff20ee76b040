-- The display tags and their numbers of games.
SELECT tag, count(DISTINCT appid) AS game_count
FROM (SELECT appid, unnest(string_split(steamspy_tags, ';')) AS tag FROM games) WHERE tag <> ''
GROUP BY tag
