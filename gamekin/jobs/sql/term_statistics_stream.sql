-- The description vocabulary.
-- uses: term_statistics
SELECT term, game_count, occurrences, idf FROM term_statistics WHERE block = 'text'
