-- requires: holdout_split
SELECT state, week_start, value, is_filled, row_from_end FROM holdout_split WHERE row_from_end <= 26
