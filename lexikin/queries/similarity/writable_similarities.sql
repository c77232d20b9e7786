-- The rows that a vector file can hold.
SELECT * FROM pair_similarity WHERE l1 != '' AND l2 != '' AND NOT contains(l1 || l2, ',')
