WITH chosen AS (
    SELECT l1, l2, has1 AND has2 AS shared,
        unnest(['prob', 'ppmi']) AS association,
        unnest([values1[2], if(isfinite(values1[3]) AND values1[3] > 0, values1[3], 0)]) AS a,
        unnest([values2[2], if(isfinite(values2[3]) AND values2[3] > 0, values2[3], 0)]) AS b
    FROM aligned_features
)
SELECT l1, l2, association,
    unnest(['overlap', 'shared_mass', 'inclusion']) AS measure_name,
    unnest([
        sum(if(isnan(a) OR isnan(b), 'NaN'::DOUBLE, least(a, b)))
            / if(isnan(sum(a)) OR isnan(sum(b)), 'NaN'::DOUBLE, least(sum(a), sum(b))),
        sum(if(shared, a + b, 0)) / sum(a + b),
        sum(if(shared, a, 0)) / sum(a)
    ]) AS score
FROM chosen
GROUP BY l1, l2, association
