-- The rating dataset of the refreshed counts.
-- uses: refresh_ratings
SELECT * FROM (WITH games AS (SELECT * FROM refresh_ratings) SELECT * FROM ($rating_dataset))
