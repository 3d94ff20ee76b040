-- The same catalog as in a batch.
-- uses: refresh_ratings
SELECT * FROM refresh_ratings
