-- Both vocabularies.
-- uses: term_counts
SELECT block, term, count(*) AS game_count, sum(term_count)::BIGINT AS occurrences,
       if(block = 'text', ln((1 + (SELECT count(*) FROM content_dataset)) / (1 + count(*))) + 1, NULL) AS idf
FROM term_counts
GROUP BY block, term
