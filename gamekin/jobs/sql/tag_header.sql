-- The vote table's tag columns.
SELECT column_name AS raw_tag, row_number() OVER () AS tag_pos FROM (DESCRIBE tag_votes) WHERE column_name <> 'appid'
