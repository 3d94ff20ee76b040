-- The catalog, unchanged.
SELECT * FROM games
