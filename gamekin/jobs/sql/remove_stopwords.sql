-- The descriptions without stop words.
-- uses: normalize_text, stop_list
SELECT appid,
       coalesce(array_to_string([w FOR w IN string_split(text, ' ') IF NOT list_contains(stops, w)], ' '), '') AS text
FROM normalize_text, stop_list
