-- The cleaned descriptions that pass.
-- uses: clean_description
SELECT appid, clean_text FROM clean_description WHERE clean_text IS NOT NULL
