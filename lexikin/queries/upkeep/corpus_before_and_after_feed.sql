SELECT 'before' AS run, line_id, file_id, line FROM arc_lines
UNION ALL
SELECT 'after', line_id, file_id, line FROM corpus_and_feed
