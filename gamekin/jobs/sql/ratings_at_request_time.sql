-- The counts known when each title was typed.
-- uses: resolve_titles, parse_review_responses
WITH known AS (
    SELECT query_no, requested_at, g.appid, fetched_at,
           coalesce(total_positive, g.positive_ratings) AS positive_ratings,
           coalesce(total_negative, g.negative_ratings) AS negative_ratings
    FROM resolve_titles t JOIN title_requests USING (query_no) JOIN games g ON g.appid = t.appid
    LEFT JOIN parse_review_responses r ON r.appid = g.appid AND status = 'ok' AND fetched_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY query_no ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *, positive_ratings / nullif(positive_ratings + negative_ratings, 0) AS rating_percentage FROM known
