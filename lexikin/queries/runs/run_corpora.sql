-- The whole corpus, and that of each runnable run.
SELECT 'whole' AS run, line_id, file_id, line FROM arc_lines
UNION ALL
SELECT 'run ' || run_name, line_id, file_id, line FROM union_corpora
