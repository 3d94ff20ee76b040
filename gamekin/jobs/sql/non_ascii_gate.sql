-- Whether each description has fewer than 40 non-ASCII words.
-- uses: remove_stopwords
SELECT appid, len([w FOR w IN string_split(text, ' ') IF strlen(w) > length(w)]) AS non_ascii_tokens,
       non_ascii_tokens < 40 AS passes
FROM remove_stopwords
