-- The raw votes other than 0.
-- uses: vote_cells
SELECT * FROM vote_cells WHERE votes <> 0
