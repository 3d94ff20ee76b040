-- The descriptions without tags and entities.
-- uses: fill_null_text
SELECT appid, regexp_replace(text, '<[^>\n]*>|&([a-z0-9]+|#[0-9]{1,6}|#x[0-9a-f]{1,6});', ' ', 'g') AS text
FROM fill_null_text
