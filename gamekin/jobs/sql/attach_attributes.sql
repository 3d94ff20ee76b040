-- The rating neighbours with their names and shares.
-- uses: rating_neighbors
SELECT n.*, name, rating_percentage FROM rating_neighbors n JOIN rating_dataset r ON r.appid = neighbor_id
