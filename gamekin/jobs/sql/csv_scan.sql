-- The descriptions, unchanged.
SELECT steam_appid, about_the_game FROM game_descriptions
