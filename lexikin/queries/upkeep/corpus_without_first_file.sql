SELECT '' AS run, line_id, file_id, line
FROM arc_lines
WHERE file_id > (SELECT min(file_id) FROM arc_lines)
