-- Each page as its archive holds it: the greatest id of a payload is a response, and the others revisit it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
