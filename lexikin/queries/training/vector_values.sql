-- One row per well-formed vector line and column.
SELECT * FROM pair_vectors UNPIVOT (value FOR measure_name IN (COLUMNS('^(freq|prob|pmi|ttest)_')))
