-- Each listing record's status and typed fields.
WITH split AS (
    SELECT DISTINCT update_id, appid, changed_at,
           regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') AS well_formed,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM listing_updates
), checked AS (
    SELECT *,
           CASE WHEN well_formed IS NOT TRUE THEN 'bad_record'
                WHEN fields[2] NOT IN ('0', '1') THEN 'bad_value'
                WHEN NOT regexp_full_match(fields[5], '[0-9]{1,18}') THEN 'bad_value'
                WHEN NOT regexp_full_match(fields[6], '[0-9]{1,18}') THEN 'bad_value'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS f
    FROM split
)
SELECT update_id, appid, changed_at, status, f[1] AS name, f[2]::BIGINT AS english, f[3] AS developer,
       f[4] AS steamspy_tags, f[5]::BIGINT AS positive_ratings, f[6]::BIGINT AS negative_ratings
FROM checked
