-- Each row's five most-voted raw tags.
-- uses: vote_cells
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY votes DESC, tag_pos) AS rank, raw_tag, votes
FROM vote_cells
QUALIFY rank <= 5
