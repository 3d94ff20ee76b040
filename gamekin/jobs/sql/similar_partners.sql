-- Each game's partners under five notions of similarity.
-- uses: description_neighbors, new_game_neighbors, rating_neighbors, pairwise_dot, game_families
SELECT 'description_neighbors' AS job, appid, neighbor_id FROM description_neighbors
UNION ALL SELECT 'new_game_neighbors', appid, neighbor_id FROM new_game_neighbors
UNION ALL SELECT 'rating_neighbors', appid, neighbor_id FROM rating_neighbors
UNION ALL SELECT 'pairwise_dot', appid_a, appid_b FROM pairwise_dot WHERE with_description
UNION ALL SELECT 'pairwise_dot', appid_b, appid_a FROM pairwise_dot WHERE with_description
UNION ALL
SELECT 'game_families', a.appid, b.appid FROM game_families a JOIN game_families b USING (family_id)
WHERE a.appid != b.appid
