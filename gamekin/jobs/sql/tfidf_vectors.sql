-- Description weights at unit length.
-- uses: term_statistics
SELECT appid, term, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY appid)) AS weight
FROM term_counts JOIN term_statistics USING (block, term)
WHERE block = 'text'
