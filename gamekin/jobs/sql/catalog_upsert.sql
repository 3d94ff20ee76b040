-- The catalog with each game's latest usable listing.
-- uses: listing_import
WITH latest AS (
    SELECT * FROM listing_import WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT games.*, 'unchanged' AS outcome FROM games ANTI JOIN latest USING (appid)
UNION ALL BY NAME
SELECT l.* EXCLUDE (update_id, changed_at, status), g.release_date, g.publisher,
       CASE WHEN g.appid IS NULL THEN 'inserted'
            WHEN (l.name, l.english, l.developer, l.steamspy_tags, l.positive_ratings, l.negative_ratings)
                 IS DISTINCT FROM
                 (g.name, g.english, g.developer, g.steamspy_tags, g.positive_ratings, g.negative_ratings)
            THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest l LEFT JOIN games g ON g.appid = l.appid
