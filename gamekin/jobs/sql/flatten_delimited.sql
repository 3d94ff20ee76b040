-- Studios and tags with spaces for semicolons.
SELECT appid, replace(coalesce(COLUMNS(['developer', 'steamspy_tags']), ''), ';', ' ') FROM games
