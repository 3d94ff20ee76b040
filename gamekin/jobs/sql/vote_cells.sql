-- Every cell of the vote table.
-- uses: tag_header
SELECT appid, raw_tag, tag_pos, coalesce(votes, 0) AS votes
FROM (SELECT * FROM tag_votes UNPIVOT INCLUDE NULLS (votes FOR raw_tag IN (COLUMNS(* EXCLUDE (appid)))))
JOIN tag_header USING (raw_tag)
