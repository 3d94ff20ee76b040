-- The rating dataset's names.
-- uses: rating_dataset
SELECT appid, name FROM rating_dataset
