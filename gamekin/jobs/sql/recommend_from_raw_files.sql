-- Both recommenders on the refreshed catalog.
-- uses: refresh_catalog
SELECT method, query_no, query_id, rank, item_id, nullif(name, '') AS name, score
FROM (
    WITH games AS (SELECT * FROM refresh_catalog)
    SELECT 'content' AS method, * FROM ($recommend_with_descriptions) WHERE metric = 'dot'
    UNION ALL BY NAME
    SELECT 'rating' AS method, * FROM ($recommend_by_rating)
)
