SELECT vector_id, l1, l2,
    coalesce(
        COLUMNS('^(freq|prob|pmi|ttest)_'),
        avg(COLUMNS('^(freq|prob|pmi|ttest)_')) OVER (),
        'NaN'::DOUBLE
    )
FROM (
    SELECT vector_id, l1, l2,
        if(isfinite(COLUMNS('^(freq|prob|pmi|ttest)_')), COLUMNS('^(freq|prob|pmi|ttest)_'), NULL)
    FROM pair_vectors
)
