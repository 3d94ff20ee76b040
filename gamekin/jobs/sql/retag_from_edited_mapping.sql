-- Each game's tags without the curator's fixes and with them.
-- uses: replace_tags, tag_matches, vote_cells
WITH merged AS (
    SELECT appid, coalesce(matched_tag, raw_tag) AS tag, min(v.tag_pos) AS tag_pos, max(votes) AS votes
    FROM vote_cells v JOIN tag_matches USING (raw_tag) GROUP BY 1, 2
), lists AS (
    SELECT appid, array_to_string(list(tag ORDER BY votes DESC, tag_pos)[:5], ';') AS voted FROM merged GROUP BY appid
)
SELECT appid, coalesce(voted, g.steamspy_tags) AS automatic_tags, r.steamspy_tags,
       automatic_tags IS DISTINCT FROM r.steamspy_tags AS changed
FROM games g JOIN replace_tags r USING (appid) LEFT JOIN lists USING (appid)
