-- Each response's status and counts.
WITH bodies AS (
    SELECT DISTINCT response_id, appid, fetched_at, if(starts_with(body, chr(65279)), body[2:], body) AS text
    FROM review_responses
), counts AS (
    SELECT *, if(json_valid(text), text, NULL)::JSON -> 'query_summary' AS summary,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT'), TRY_CAST(v AS BIGINT), NULL)
            FOR v IN json_extract(summary, ['num_reviews', 'total_positive', 'total_negative'])] AS n
    FROM bodies
)
SELECT response_id, appid, fetched_at,
       CASE WHEN n[1] = 0 THEN 'no_reviews' WHEN list_count(n) = 3 THEN 'ok' ELSE 'malformed' END AS status,
       if(status = 'ok', n[1], NULL) AS num_reviews,
       if(status = 'ok', n[2], NULL) AS total_positive,
       if(status = 'ok', n[3], NULL) AS total_negative
FROM counts
