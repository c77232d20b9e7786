-- The names of the 24 similarity columns, numbered from 1.
SELECT unnest(names) AS measure_name, generate_subscripts(names, 1) AS column_no
FROM (
    SELECT flatten([
        [a || '_' || m FOR m IN ['manhattan', 'euclidean', 'cosine', 'jaccard', 'dice', 'js']]
        FOR a IN ['freq', 'prob', 'pmi', 'ttest']
    ]) AS names
)
