-- The final tag mapping.
-- uses: map_tags
SELECT raw_tag, tag FROM map_tags
