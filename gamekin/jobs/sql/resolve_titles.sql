-- Each title's best match.
-- uses: fuzzy_join
WITH best AS (
    SELECT query_no, appid, name AS matched_name, score, count(*) OVER (PARTITION BY query_no, score) AS ties
    FROM fuzzy_join
    QUALIFY row_number() OVER (PARTITION BY query_no ORDER BY score DESC, appid) = 1
)
SELECT query_no, title, appid, matched_name, score, coalesce(ties, 0) AS tied_games
FROM title_requests LEFT JOIN best USING (query_no)
