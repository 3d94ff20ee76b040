-- Name, studios and tags as lower-case words without stop words.
-- uses: stop_list
WITH split AS (
    SELECT appid, regexp_extract_all(COLUMNS(['name', 'developer', 'steamspy_tags']), '[\p{L}\p{N}_]+') FROM games
)
SELECT appid,
       coalesce(array_to_string([lower(w) FOR w IN name IF lower(w) NOT IN stops], ' '), '') AS name,
       coalesce(array_to_string([lower(w) FOR w IN developer IF lower(w) NOT IN stops], ' '), '') AS developer,
       coalesce(array_to_string([lower(w) FOR w IN steamspy_tags IF lower(w) NOT IN stops], ' '), '') AS steamspy_tags
FROM split, stop_list
