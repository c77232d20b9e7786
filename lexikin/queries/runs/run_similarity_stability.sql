-- let corpus = run_corpora
WITH cells AS (
    SELECT *
    FROM run_similarities UNPIVOT (value FOR measure_name IN (COLUMNS('^(freq|prob|pmi|ttest)_')))
    WHERE isfinite(value)
), points AS (
    SELECT own.run, measure_name, own.value AS x, whole.value AS y
    FROM cells AS own
    JOIN cells AS whole USING (l1, l2, measure_name)
    WHERE whole.run = 'whole'
)
SELECT run_name, measure_name,
    count(x) AS n_pairs,
    if(count(DISTINCT round(x, 12)) > 1 AND count(DISTINCT round(y, 12)) > 1, corr(x, y), NULL)
        AS correlation
FROM (SELECT DISTINCT run_name, 'run ' || run_name AS run FROM run_paths WHERE runnable)
JOIN measure_names ON true
LEFT JOIN points USING (run, measure_name)
GROUP BY run_name, measure_name
