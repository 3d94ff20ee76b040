-- The names that score 90 or more with each other.
-- The edit distance never exceeds the number of letters outside the common subsequence.
WITH compared AS (
    SELECT a.appid AS appid_a, b.appid AS appid_b, a.name AS ours, b.name AS theirs
    FROM games a JOIN games b ON a.appid < b.appid
    WHERE levenshtein(
        regexp_replace(lower(a.name), '[^ -~]', '?', 'g'), regexp_replace(lower(b.name), '[^ -~]', '?', 'g')
    ) <= 0.11 * (length(a.name) + length(b.name))
)
SELECT appid_a, appid_b, c.ours AS name_a, c.theirs AS name_b, score
FROM compared c JOIN ($fuzzy_scores) s ON lower(c.ours) = s.ours AND lower(c.theirs) = s.theirs
WHERE score >= 90
