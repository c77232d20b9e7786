SELECT l1, l2,
    count(*) FILTER (has1 AND has2) AS n_shared,
    count(*) FILTER (NOT has2) AS n_only1,
    count(*) FILTER (NOT has1) AS n_only2,
    count(*) FILTER (has1 != has2) AS n_symdiff,
    coalesce(list(feature ORDER BY feature) FILTER (has1 AND has2), []) AS shared_features
FROM aligned_features
GROUP BY l1, l2
