-- The fuzzy score of each two texts (ours, theirs) in a table named compared.
-- After some letters of ours, ends[n] is the shortest start of theirs that shares a subsequence of n letters with them.
WITH RECURSIVE lowered AS (SELECT DISTINCT lower(ours) AS ours, lower(theirs) AS theirs FROM compared),
walk(ours, theirs, done, ends) AS (
    SELECT ours, theirs, 0, []::BIGINT[] FROM lowered WHERE ours <> '' AND theirs <> ''
    UNION ALL
    SELECT ours, theirs, done + 1,
           list_filter(
               list_transform(
                   list_prepend(0, ends),
                   lambda shorter, n:
                       least(ends[n], shorter + nullif(instr(substr(theirs, shorter + 1), ours[done + 1]), 0))
               ),
               lambda e: e IS NOT NULL
           )
    FROM walk WHERE done < length(ours)
)
SELECT ours, theirs, round_even(200 * len(ends) / (length(ours) + length(theirs)), 0)::BIGINT AS score
FROM walk WHERE done = length(ours)
