-- The English games with 1000 votes or more.
SELECT appid, name, positive_ratings, negative_ratings, positive_ratings + negative_ratings AS total_ratings,
       positive_ratings / total_ratings AS rating_percentage
FROM games
WHERE english = 1 AND total_ratings >= 1000
