-- The same rows as the stored features.
-- uses: feature_store
SELECT * FROM feature_store
