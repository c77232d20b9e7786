-- The corpus and the distinct messages of the feed, whose batch number stands in for a line id.
SELECT '' AS run, NULL AS line_id, file_id, line FROM arc_lines
UNION ALL
SELECT '', batch_no, NULL, line FROM (SELECT DISTINCT * FROM arc_feed)
