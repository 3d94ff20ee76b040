-- The 20 most similar games that share no studio.
-- uses: request_scores
WITH studios AS (SELECT appid, [s FOR s IN string_split(coalesce(developer, ''), ';') IF s <> ''] AS names FROM games)
SELECT query_no, query_id, row_number() OVER (PARTITION BY query_no ORDER BY dot DESC, item_id) AS rank,
       item_id, name, dot AS score
FROM request_scores JOIN studios ours ON ours.appid = query_id JOIN studios theirs ON theirs.appid = item_id
WHERE NOT with_description AND item_id <> query_id AND NOT list_has_any(ours.names, theirs.names)
QUALIFY rank <= 20
