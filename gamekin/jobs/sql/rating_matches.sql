-- Each title's best match in the rating dataset.
-- uses: fuzzy_join, rating_dataset
SELECT query_no, title, appid AS query_id, name AS matched_name
FROM fuzzy_join SEMI JOIN rating_dataset USING (appid)
QUALIFY row_number() OVER (PARTITION BY query_no ORDER BY score DESC, appid) = 1
