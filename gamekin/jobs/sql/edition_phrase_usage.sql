-- How often each phrase occurs and wins.
-- uses: winning_phrases
SELECT priority, phrase,
       (SELECT count(*) FROM games WHERE contains(name, p.phrase)) AS titles_containing,
       (SELECT count(*) FROM winning_phrases w WHERE w.priority = p.priority) AS titles_stripped,
       (SELECT min(e.priority) FROM edition_phrases e
        WHERE e.priority < p.priority AND e.phrase <> '' AND contains(p.phrase, e.phrase)) AS shadowed_by
FROM edition_phrases p WHERE phrase <> ''
