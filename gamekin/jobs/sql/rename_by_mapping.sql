-- The votes other than 0, renamed by the fixes alone.
-- uses: vote_cells
SELECT appid, coalesce(nullif(f.tag, ''), raw_tag) AS tag, min(tag_pos) AS tag_pos, max(v.votes) AS votes
FROM vote_cells v LEFT JOIN tag_fixes f USING (raw_tag)
GROUP BY 1, 2 HAVING max(v.votes) <> 0
