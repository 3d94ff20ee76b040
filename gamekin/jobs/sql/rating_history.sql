-- Periods of unchanged counts.
-- uses: numbered_responses
WITH readings AS (
    SELECT * FROM numbered_responses WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY appid, fetched_at ORDER BY age) = 1
), changes AS (
    SELECT * FROM readings
    QUALIFY [total_positive, total_negative]
        IS DISTINCT FROM lag([total_positive, total_negative]) OVER (PARTITION BY appid ORDER BY fetched_at)
)
SELECT appid, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY appid ORDER BY fetched_at) AS valid_to,
       total_positive AS positive_ratings, total_negative AS negative_ratings
FROM changes
