-- The descriptions without nulls.
-- uses: unique_descriptions
SELECT appid, coalesce(about_the_game, '') AS text FROM unique_descriptions
