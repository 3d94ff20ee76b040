-- The cleaned descriptions, null where they do not pass.
-- uses: non_ascii_gate
SELECT appid, if(passes, text, NULL) AS clean_text, non_ascii_tokens
FROM remove_stopwords JOIN non_ascii_gate USING (appid)
