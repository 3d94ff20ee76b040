-- The five tags most often voted together with each tag.
-- uses: vote_cells
WITH carried AS (SELECT appid, raw_tag, count(*) OVER (PARTITION BY raw_tag) AS games FROM vote_cells WHERE votes > 0),
pairs AS (
    SELECT a.raw_tag, b.raw_tag AS related_tag, count(*) AS shared_games,
           count(*) / (a.games + b.games - count(*)) AS score
    FROM carried a JOIN carried b ON a.appid = b.appid AND a.raw_tag <> b.raw_tag
    GROUP BY a.raw_tag, b.raw_tag, a.games, b.games
)
SELECT raw_tag, row_number() OVER (PARTITION BY raw_tag ORDER BY score DESC, related_tag) AS rank,
       related_tag, shared_games, score
FROM pairs
QUALIFY rank <= 5
