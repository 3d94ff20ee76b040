-- The games never fetched or failing now.
-- uses: numbered_responses
WITH marked AS (
    SELECT *, bool_and(status = 'malformed') OVER (PARTITION BY appid ORDER BY age) AS in_streak FROM numbered_responses
)
SELECT appid, if(count(age) = 0, 'not_fetched', 'malformed') AS reason, count(*) FILTER (in_streak) AS failures,
       min(fetched_at) FILTER (in_streak) AS failing_since, max(fetched_at) FILTER (status = 'ok') AS last_ok_at
FROM games LEFT JOIN marked USING (appid)
GROUP BY appid HAVING count(age) = 0 OR failures > 0
