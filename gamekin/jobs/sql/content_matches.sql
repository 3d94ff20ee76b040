-- Each title's best match in the content dataset.
-- uses: fuzzy_join, content_dataset
SELECT query_no, title, appid AS query_id, name AS matched_name
FROM fuzzy_join SEMI JOIN content_dataset USING (appid)
QUALIFY row_number() OVER (PARTITION BY query_no ORDER BY score DESC, appid) = 1
