-- The pairs to compare.
SELECT DISTINCT l1, l2 FROM gold_pairs
