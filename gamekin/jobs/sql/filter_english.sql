-- The English games.
SELECT * FROM games WHERE english = 1
