-- The corpus and the distinct messages of the feed, as two runs.
SELECT 'corpus' AS run, line_id, file_id, line FROM arc_lines
UNION ALL
SELECT DISTINCT 'feed', feed_id, NULL, line FROM arc_feed
