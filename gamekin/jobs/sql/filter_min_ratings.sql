-- The games with 1000 votes or more.
SELECT * FROM games WHERE positive_ratings + negative_ratings >= 1000
