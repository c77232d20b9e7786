-- The 24 similarities as columns, per run and pair.
SELECT *
FROM (SELECT * EXCLUDE (kl1, kl2) FROM run_measures)
PIVOT (
    first(manhattan) AS manhattan, first(euclidean) AS euclidean, first(cosine) AS cosine,
    first(jaccard) AS jaccard, first(dice) AS dice, first(js) AS js
    FOR association IN ('freq', 'prob', 'pmi', 'ttest')
)
