-- Every game's share as a percentage.
-- uses: rating_stats
SELECT appid, round_even((rating_percentage * 100)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS percent FROM rating_stats
