SELECT l1, l2, jaccard, n_shared FROM profile_pairs WHERE l1 < l2 AND round(jaccard, 9) >= 0.1
