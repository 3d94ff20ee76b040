-- Each tag's 20 best-rated games after a refresh.
-- uses: refresh_catalog
WITH tagged AS (
    SELECT DISTINCT unnest(string_split(steamspy_tags, ';')) AS tag, appid, name,
           positive_ratings + negative_ratings AS total_ratings, positive_ratings / total_ratings AS rating_percentage
    FROM refresh_catalog WHERE english = 1 AND total_ratings >= 1000
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY rating_percentage DESC, appid) AS rank,
       appid, name, total_ratings, rating_percentage
FROM tagged WHERE tag <> ''
QUALIFY rank <= 20
