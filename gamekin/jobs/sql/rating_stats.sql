-- Every game's total and share.
SELECT appid, name, positive_ratings, negative_ratings, positive_ratings + negative_ratings AS total_ratings,
       positive_ratings / nullif(total_ratings, 0) AS rating_percentage
FROM games
