-- The same answers as in a batch.
-- uses: recommend_by_content
SELECT * FROM recommend_by_content
