SELECT line_id, file_id, line, reason FROM checked_lines WHERE reason IS NOT NULL
