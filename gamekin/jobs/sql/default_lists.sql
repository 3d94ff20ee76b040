-- Each game's 20 closest games by the dot product of metadata.
-- uses: similarity_index
SELECT appid, rank, neighbor_id, score FROM similarity_index WHERE metric = 'dot' AND NOT with_description
