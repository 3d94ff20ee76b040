WITH RECURSIVE vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), cells AS (
    SELECT vec_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS place FROM vectors
), drawn AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster FROM vectors QUALIFY cluster < 8
), centroids AS (
    SELECT 0 AS step, cluster, list(x ORDER BY place) AS centroid FROM drawn JOIN cells USING (vec_id) GROUP BY cluster
    UNION ALL (
        WITH gaps AS (
            SELECT vec_id, cluster, sum((x - centroid[place]) * (x - centroid[place])) AS distance FROM cells, centroids GROUP BY ALL
        ), homes AS (
            SELECT vec_id, first(cluster ORDER BY distance, cluster) AS cluster FROM gaps GROUP BY vec_id
        ), means AS (
            SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS x FROM homes JOIN cells USING (vec_id) GROUP BY ALL
        ), moved AS (
            SELECT cluster, list(x ORDER BY place) AS mean FROM means GROUP BY cluster
        )
        SELECT step + 1, cluster, coalesce(mean, centroid) FROM centroids LEFT JOIN moved USING (cluster) WHERE step < 10
    )
), members AS (
    SELECT vec_id, cluster, centroid, sum((x - centroid[place]) * (x - centroid[place]))::BIGINT AS distance
    FROM cells, centroids WHERE step = 10 GROUP BY vec_id, cluster, centroid
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
