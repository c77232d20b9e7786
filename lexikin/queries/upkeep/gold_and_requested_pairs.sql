SELECT l1, l2 FROM gold_pairs
UNION
SELECT l1, l2 FROM stemmed_requests WHERE l1 IS NOT NULL AND l2 IS NOT NULL
