-- The descriptions as lower-case words.
-- uses: strip_markup
SELECT appid, trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')) AS text FROM strip_markup
