-- The games with their descriptions.
-- uses: unique_descriptions
SELECT * FROM games JOIN unique_descriptions USING (appid)
