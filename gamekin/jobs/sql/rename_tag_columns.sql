-- The renamed votes other than 0.
-- uses: merged_votes
SELECT * FROM merged_votes WHERE votes <> 0
