SELECT ['feature', 'label', NULL, 'total'][grouping(t.label, t.feature) + 1] AS grain,
    coalesce(t.label, '') AS label,
    coalesce(t.feature, '') AS feature,
    coalesce(sum(total_count), 0)::BIGINT AS count_f,
    count(DISTINCT head) AS n_lexemes
FROM tokens AS t
WHERE kept
GROUP BY ROLLUP (t.label, t.feature)
