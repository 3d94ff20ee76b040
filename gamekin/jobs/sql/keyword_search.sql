-- The 20 games with the most weight on each request's terms.
-- uses: feature_store
WITH keywords AS (
    SELECT DISTINCT query_no, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS term FROM title_requests
), scores AS (
    SELECT query_no, appid AS item_id, count(DISTINCT term) AS matched_terms, round(sum(weight), 6) AS score
    FROM keywords JOIN feature_store USING (term) WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
)
SELECT query_no, row_number() OVER (PARTITION BY query_no ORDER BY score DESC, item_id) AS rank, item_id,
       matched_terms, score
FROM scores
QUALIFY rank <= 20
