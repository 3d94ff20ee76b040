-- Every problem of the inputs.
SELECT 'no_name' AS problem, appid FROM games WHERE coalesce(name, '') = ''
UNION SELECT 'no_developer', appid FROM games WHERE coalesce(developer, '') = ''
UNION SELECT 'no_tags', appid FROM games WHERE coalesce(steamspy_tags, '') = ''
UNION SELECT 'bad_english', appid FROM games WHERE (english IN (0, 1)) IS NOT TRUE
UNION SELECT 'bad_votes', appid FROM games WHERE (positive_ratings >= 0 AND negative_ratings >= 0) IS NOT TRUE
UNION SELECT 'repeated_name', a.appid FROM games a JOIN games b USING (name) WHERE name <> '' AND a.appid <> b.appid
UNION SELECT 'no_description', appid FROM games ANTI JOIN game_descriptions ON steam_appid = appid
UNION SELECT 'no_tag_votes', appid FROM games ANTI JOIN tag_votes USING (appid)
UNION SELECT 'empty_description', steam_appid FROM game_descriptions WHERE coalesce(about_the_game, '') = ''
UNION SELECT 'repeated_description', steam_appid FROM game_descriptions GROUP BY steam_appid HAVING count(*) > 1
UNION SELECT 'orphan_description', steam_appid FROM game_descriptions ANTI JOIN games ON steam_appid = appid
UNION SELECT 'orphan_tag_votes', appid FROM tag_votes ANTI JOIN games USING (appid)
UNION SELECT 'orphan_response', appid FROM review_responses ANTI JOIN games USING (appid)
