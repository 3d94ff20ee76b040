-- One description per game.
SELECT DISTINCT steam_appid AS appid, about_the_game FROM game_descriptions
