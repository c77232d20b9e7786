SELECT file_id, path,
    count(line_id) AS n_lines,
    count(line_id) FILTER (reason IS NULL) AS n_valid,
    count(*) FILTER (reason IN ('head_index', 'empty_tail')) AS n_dropped,
    count(*) FILTER (reason IN ('columns', 'token_fields', 'count')) AS n_fatal,
    min(line_id) FILTER (reason IN ('columns', 'token_fields', 'count')) AS first_fatal_line_id,
    n_fatal = 0 AS passes_strict
FROM corpus_files
LEFT JOIN checked_lines USING (file_id)
GROUP BY file_id, path
