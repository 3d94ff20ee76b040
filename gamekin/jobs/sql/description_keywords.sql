-- The ten heaviest terms of each description.
-- uses: tfidf_vectors
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY round(v.weight, 6) DESC, term) AS rank, term,
       round(v.weight, 6) AS weight
FROM tfidf_vectors v
QUALIFY rank <= 10
