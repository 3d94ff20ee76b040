-- The words of each document that lie inside ten consecutive words of an item, or inside the whole of a shorter item.
WITH sources AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), texts AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM sources
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM texts WHERE NOT is_document AND len(words) > 0
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE is_document
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
), runs AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS run
    FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM runs JOIN windows USING (run, size)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE is_document) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
