-- The catalog with its descriptions, empty strings having become null.
-- uses: unique_descriptions
SELECT appid, nullif(name, '') AS name, release_date, english, nullif(developer, '') AS developer,
       nullif(steamspy_tags, '') AS steamspy_tags, positive_ratings, negative_ratings,
       nullif(about_the_game, '') AS about_the_game
FROM games LEFT JOIN unique_descriptions USING (appid)
