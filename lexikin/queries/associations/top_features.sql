SELECT lexeme, association,
    (row_number() OVER (
        PARTITION BY lexeme, association ORDER BY round(score, 9) DESC, feature
    ))::INTEGER AS rank_no,
    feature, score
FROM (
    SELECT lexeme, feature,
        unnest(['freq', 'pmi', 'ttest']) AS association, unnest([freq, pmi, ttest]) AS score
    FROM assoc_measures
)
WHERE isfinite(score)
QUALIFY rank_no <= 10
