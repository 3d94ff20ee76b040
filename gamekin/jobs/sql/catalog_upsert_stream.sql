-- The same catalog as in a batch.
-- uses: catalog_upsert
SELECT * EXCLUDE (outcome) FROM catalog_upsert
