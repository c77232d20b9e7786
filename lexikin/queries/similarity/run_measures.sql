-- The six measures and both divergences, per run, pair and association.
SELECT run, l1, l2, association,
    sum(abs(a - b)) AS manhattan,
    sqrt(sum((a - b) * (a - b))) AS euclidean,
    sum(a * b) / (sqrt(sum(a * a)) * sqrt(sum(b * b))) AS cosine,
    sum(lower_value) / sum(greatest(a, b)) AS jaccard,
    2 * sum(lower_value) / sum(a + b) AS dice,
    sum(if(has1, a * ln(a / ((a + b) / 2)), 0)) AS kl1,
    sum(if(has2, b * ln(b / ((a + b) / 2)), 0)) AS kl2,
    kl1 + kl2 AS js
FROM (
    SELECT *, if(isnan(a) OR isnan(b), 'NaN'::DOUBLE, least(a, b)) AS lower_value
    FROM (
        SELECT run, l1, l2, has1, has2,
            unnest(['freq', 'prob', 'pmi', 'ttest']) AS association,
            unnest(values1) AS a,
            unnest(values2) AS b
        FROM aligned_features
    )
)
GROUP BY run, l1, l2, association
