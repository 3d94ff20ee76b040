-- The stop words as one list.
SELECT coalesce(list(word), []) AS stops FROM stop_words
