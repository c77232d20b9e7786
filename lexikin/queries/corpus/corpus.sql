-- The lines to count. All that builds on this keeps the values of "run" apart.
SELECT '' AS run, line_id, file_id, line FROM arc_lines
