-- The automatic matches with the fixes applied.
-- uses: tag_matches
SELECT m.raw_tag, tag_pos, matched_tag, score, if(f.raw_tag IS NULL, matched_tag, f.tag) AS tag
FROM tag_matches m LEFT JOIN tag_fixes f ON f.raw_tag = m.raw_tag
