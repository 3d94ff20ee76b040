-- The requests whose best match in a dataset is worse than their best match in the catalog.
-- uses: fuzzy_join, resolve_titles, dataset_exclusions
WITH statuses AS (
    SELECT 'content' AS dataset, appid, content_status AS status FROM dataset_exclusions
    UNION ALL SELECT 'rating', appid, rating_status FROM dataset_exclusions
), answered AS (
    SELECT dataset, query_no, appid AS query_id, name, score FROM fuzzy_join JOIN statuses USING (appid)
    WHERE status = 'kept'
    QUALIFY row_number() OVER (PARTITION BY dataset, query_no ORDER BY score DESC, appid) = 1
)
SELECT a.dataset, query_no, title, m.appid AS meant_id, m.matched_name AS meant_name, m.score AS meant_score,
       query_id, a.name AS matched_name, a.score, status AS reason
FROM answered a JOIN resolve_titles m USING (query_no) JOIN statuses s ON s.dataset = a.dataset AND s.appid = m.appid
WHERE a.score < m.score
