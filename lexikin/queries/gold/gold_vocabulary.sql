SELECT lexeme, n_words, n_pairs,
    coalesce(count_l, 0) AS count_l,
    coalesce(len(features), 0) AS n_features
FROM (
    SELECT lexeme, count(DISTINCT word) AS n_words, count(DISTINCT (l1, l2)) AS n_pairs
    FROM (SELECT l1, l2, unnest([l1, l2]) AS lexeme, unnest([w1, w2]) AS word FROM gold_pairs)
    GROUP BY lexeme
)
LEFT JOIN lexeme_counts USING (lexeme)
LEFT JOIN feature_sets USING (lexeme)
