SELECT run_name, line_id, file_id, line
FROM arc_lines
JOIN run_paths USING (file_id)
WHERE runnable
