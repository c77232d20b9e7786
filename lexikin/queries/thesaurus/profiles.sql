-- The finite positive PMI values of the lexemes that have ten or more.
SELECT lexeme, feature, pmi,
    sum(pmi) OVER own AS mass,
    sqrt(sum(pmi * pmi) OVER own) AS length
FROM assoc_measures
WHERE isfinite(pmi) AND pmi > 0
WINDOW own AS (PARTITION BY lexeme)
QUALIFY count(*) OVER own >= 10
