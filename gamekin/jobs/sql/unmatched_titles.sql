-- The titles that a dataset has no match for.
-- uses: content_matches, rating_matches
SELECT *, query_no IN (SELECT query_no FROM fuzzy_join) AS in_catalog
FROM (
    SELECT 'content' AS dataset, query_no, title FROM title_requests ANTI JOIN content_matches USING (query_no)
    UNION ALL
    SELECT 'rating', query_no, title FROM title_requests ANTI JOIN rating_matches USING (query_no)
)
