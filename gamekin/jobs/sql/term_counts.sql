-- How often each term occurs in each game's metadata and description.
-- uses: content_dataset
WITH texts AS (
    SELECT appid, 'meta' AS block, recommendation_info AS text FROM content_dataset
    UNION ALL
    SELECT appid, 'text', about_the_game FROM content_dataset
)
SELECT appid, block, term, count(*) AS term_count
FROM (SELECT appid, block, unnest(regexp_extract_all(text, '[\p{L}\p{N}_]{2,}')) AS term FROM texts)
GROUP BY ALL
