-- The first rule that keeps each game out of each dataset.
-- uses: clean_description
SELECT appid,
       CASE WHEN english IS DISTINCT FROM 1 THEN 'not_english'
            WHEN non_ascii_tokens IS NULL THEN 'no_description'
            WHEN clean_text IS NULL THEN 'non_ascii'
            ELSE 'kept' END AS content_status,
       CASE WHEN english IS DISTINCT FROM 1 THEN 'not_english'
            WHEN positive_ratings + negative_ratings IS NULL THEN 'no_counts'
            WHEN positive_ratings + negative_ratings < 1000 THEN 'few_votes'
            ELSE 'kept' END AS rating_status
FROM games LEFT JOIN clean_description USING (appid)
