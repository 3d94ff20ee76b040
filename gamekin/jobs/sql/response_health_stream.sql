-- Each day's responses by status.
-- uses: parse_review_responses
SELECT fetched_at::DATE AS fetch_date, count(*) AS responses, count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'no_reviews') AS no_reviews, count(*) FILTER (status = 'malformed') AS malformed,
       malformed / responses AS malformed_share
FROM parse_review_responses
GROUP BY fetch_date
