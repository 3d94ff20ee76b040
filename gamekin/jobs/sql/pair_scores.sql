-- Every metric for every ordered pair of games, without and with descriptions.
-- uses: feature_store
WITH settings(with_description) AS (VALUES (false), (true)),
features AS (SELECT * FROM feature_store, settings WHERE with_description OR block = 'meta'),
sizes AS (
    SELECT with_description, appid, count(term) AS terms, coalesce(sum(weight * weight), 0) AS norm
    FROM (SELECT appid, with_description FROM content_dataset, settings)
    LEFT JOIN features USING (appid, with_description)
    GROUP BY ALL
), products AS (
    SELECT with_description, a.appid, b.appid AS neighbor_id, count(*) AS shared, sum(a.weight * b.weight) AS product
    FROM features a JOIN features b USING (with_description, block, term)
    GROUP BY ALL
), pairs AS (
    SELECT with_description, a.appid, b.appid AS neighbor_id, a.terms + b.terms AS terms, a.norm AS ours,
           b.norm AS theirs
    FROM sizes a JOIN sizes b USING (with_description)
)
SELECT with_description, appid, neighbor_id, coalesce(shared, 0) AS shared_features,
       terms - shared_features AS all_features,
       round(coalesce(product, 0), 6) AS dot,
       round(coalesce(product / sqrt(ours * theirs), 0), 6) AS cosine,
       round(sqrt(greatest(ours + theirs - 2 * coalesce(product, 0), 0)), 6) AS euclidean,
       round(1e6 * shared_features / greatest(all_features, 1)) / 1e6 AS jaccard
FROM pairs LEFT JOIN products USING (with_description, appid, neighbor_id)
