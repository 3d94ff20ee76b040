-- The three heaviest shared features of each recommendation.
-- uses: recommend_with_descriptions
WITH shared AS (
    SELECT query_id, item_id, a.block, a.term, round(a.weight * b.weight, 6) AS contribution
    FROM (SELECT DISTINCT query_id, item_id FROM recommend_with_descriptions WHERE metric = 'dot')
    JOIN feature_store a ON a.appid = query_id
    JOIN feature_store b ON b.appid = item_id AND b.block = a.block AND b.term = a.term
)
SELECT query_id, item_id,
       row_number() OVER (PARTITION BY query_id, item_id ORDER BY contribution DESC, block, term) AS term_rank,
       block, term, contribution
FROM shared
QUALIFY term_rank <= 3
