-- The first listed phrase that each name contains.
SELECT appid, min(priority) AS priority, arg_min(phrase, priority) AS phrase
FROM games JOIN edition_phrases ON phrase <> '' AND contains(name, phrase)
GROUP BY appid
