-- The 20 nearest embeddings under both distances.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, round(list_distance(a.v, b.v), 6) AS euclidean,
           sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)) AS lengths,
           abs(round(if(lengths = 0, 1, 1 - list_dot_product(a.v, b.v) / lengths), 6)) AS cosine
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
)
SELECT metric, vec_id, row_number() OVER (PARTITION BY metric, vec_id ORDER BY distance, neighbor_id) AS rank,
       neighbor_id, distance
FROM pairs UNPIVOT (distance FOR metric IN (euclidean, cosine))
QUALIFY rank <= 20
