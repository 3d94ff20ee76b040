-- Games and responses by status.
-- uses: numbered_responses
SELECT status, count(*) FILTER (age = 1) AS game_count, count(age) AS responses
FROM (VALUES ('ok'), ('no_reviews'), ('malformed')) s(status) LEFT JOIN numbered_responses USING (status)
GROUP BY status
UNION ALL
SELECT 'not_fetched', count(*), 0 FROM games ANTI JOIN review_responses USING (appid)
