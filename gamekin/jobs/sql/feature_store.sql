-- Metadata counts beside description weights.
-- uses: count_vectors, tfidf_vectors
SELECT appid, 'meta' AS block, term, term_count::DOUBLE AS weight FROM count_vectors
UNION ALL
SELECT appid, 'text', term, weight FROM tfidf_vectors
