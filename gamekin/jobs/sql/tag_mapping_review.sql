-- The unfixed matches that are missing, tied or shared.
-- uses: tag_matches, vote_cells
WITH facts AS (
    SELECT raw_tag, matched_tag, score, tied_candidates,
           (SELECT count(*) FROM tag_matches o WHERE o.matched_tag = m.matched_tag) AS sharing_raw_tags,
           (SELECT count(*) FROM vote_cells v WHERE v.raw_tag = m.raw_tag AND votes > 0) AS voted_games
    FROM tag_matches m ANTI JOIN tag_fixes USING (raw_tag)
)
SELECT * FROM facts WHERE matched_tag IS NULL OR tied_candidates > 1 OR sharing_raw_tags > 1
