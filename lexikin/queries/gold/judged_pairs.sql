-- The first gold line of each ordered stem pair.
SELECT * FROM gold_pairs QUALIFY row_number() OVER (PARTITION BY l1, l2 ORDER BY line_no) = 1
