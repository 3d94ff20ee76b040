-- The lower-case words of each stripped name.
-- uses: strip_editions
SELECT appid, regexp_extract_all(lower(name), '[\p{L}\p{N}_]+') AS words FROM strip_editions
