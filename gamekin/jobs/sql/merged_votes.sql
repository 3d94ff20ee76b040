-- Every cell under its display name, equal names merged.
-- uses: vote_cells, map_tags
SELECT appid, coalesce(nullif(m.tag, ''), raw_tag) AS tag, min(v.tag_pos) AS tag_pos, max(votes) AS votes
FROM vote_cells v JOIN map_tags m USING (raw_tag)
GROUP BY 1, 2
