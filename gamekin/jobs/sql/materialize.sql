-- The content dataset, unchanged.
-- uses: content_dataset
SELECT * FROM content_dataset
