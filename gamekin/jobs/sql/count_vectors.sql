-- Term counts of the metadata.
-- uses: term_counts
SELECT appid, term, term_count FROM term_counts WHERE block = 'meta'
