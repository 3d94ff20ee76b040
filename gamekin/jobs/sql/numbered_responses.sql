-- The responses for catalog games, numbered per game from the latest.
-- uses: parse_review_responses
SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, response_id DESC) AS age
FROM parse_review_responses SEMI JOIN games USING (appid)
