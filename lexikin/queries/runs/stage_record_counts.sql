-- let corpus = run_corpora
WITH sides AS (
    SELECT l1, l2, unnest([l1, l2]) AS lexeme FROM compared_pairs
), sized AS (
    SELECT run, lexeme, count(*) AS n FROM run_counts SEMI JOIN sides USING (lexeme) GROUP BY ALL
), figures AS (
    SELECT run_name,
        (SELECT count(*) FROM checked_lines WHERE run = own AND reason IS NULL) AS n_lines,
        (SELECT count(head) FROM tokens WHERE run = own) AS n_arcs,
        (SELECT count(*) FROM tokens WHERE run = own) AS n_tokens,
        (SELECT count(*) FROM run_lexemes WHERE run = own) AS n_lexemes,
        (SELECT count(*) FROM run_counts WHERE run = own) AS n_cells,
        (SELECT count(DISTINCT feature) FROM run_counts WHERE run = own) AS n_features,
        (SELECT count(*) FROM sized WHERE run = own) AS n_vectors,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM sized WHERE run = own) AS n_entries,
        (SELECT count(*) FROM sides JOIN sized USING (lexeme) WHERE run = own) AS n_sides,
        (SELECT count(DISTINCT (l1, l2)) FROM sides JOIN sized USING (lexeme) WHERE run = own)
            AS n_pairs
    FROM (SELECT DISTINCT run_name, 'run ' || run_name AS own FROM run_paths WHERE runnable)
)
SELECT run_name,
    unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS stage,
    unnest([
        n_lines, n_arcs, n_cells, n_tokens, n_cells + n_lexemes, n_cells + n_features, n_entries,
        n_sides
    ]) AS records_in,
    unnest([n_lines, n_cells, n_features, n_lexemes, n_cells, n_cells, n_vectors, n_pairs])
        AS rows_out
FROM figures
