-- For each requested game, the games that share the most lists with it for their popularity.
-- uses: resolve_titles
WITH held AS (
    SELECT list_id, appid, count(*) OVER (PARTITION BY appid) AS lists
    FROM (SELECT DISTINCT list_id, appid FROM title_requests JOIN resolve_titles USING (query_no))
    WHERE appid IS NOT NULL
), pairs AS (
    SELECT a.appid, b.appid AS neighbor_id, count(*) AS shared_lists,
           round(count(*) / sqrt(a.lists * b.lists), 6) AS score
    FROM held a JOIN held b USING (list_id) WHERE a.appid != b.appid
    GROUP BY a.appid, b.appid, a.lists, b.lists
)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY score DESC, neighbor_id) AS rank, neighbor_id,
       shared_lists, score
FROM pairs
QUALIFY rank <= 20
