SELECT l1, l2, related,
    coalesce(len(a.features), 0) AS n_features1,
    coalesce(len(b.features), 0) AS n_features2,
    if(n_features1 > 0, if(n_features2 > 0, 'both', 'first'), if(n_features2 > 0, 'second', 'none'))
        AS coverage
FROM judged_pairs
LEFT JOIN feature_sets AS a ON a.lexeme = l1
LEFT JOIN feature_sets AS b ON b.lexeme = l2
