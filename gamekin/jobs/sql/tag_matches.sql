-- Each raw tag's best display tag, if any scores 60.
-- uses: tag_header, distinct_tags
WITH compared AS (SELECT raw_tag AS ours, tag AS theirs FROM tag_header, distinct_tags),
best AS (
    SELECT raw_tag, tag AS matched_tag, score, count(*) OVER (PARTITION BY raw_tag, score) AS ties
    FROM ($fuzzy_scores) JOIN tag_header ON lower(raw_tag) = ours JOIN distinct_tags ON lower(tag) = theirs
    WHERE score >= 60
    QUALIFY row_number() OVER (PARTITION BY raw_tag ORDER BY score DESC, tag) = 1
)
SELECT raw_tag, tag_pos, matched_tag, score, coalesce(ties, 0) AS tied_candidates
FROM tag_header LEFT JOIN best USING (raw_tag)
