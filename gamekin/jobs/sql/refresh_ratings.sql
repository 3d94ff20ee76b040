-- The catalog with each game's latest usable counts.
-- uses: parse_review_responses
WITH latest AS (
    SELECT * FROM parse_review_responses WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT games.* REPLACE (
    coalesce(total_positive, positive_ratings) AS positive_ratings,
    coalesce(total_negative, negative_ratings) AS negative_ratings
)
FROM games LEFT JOIN latest USING (appid)
