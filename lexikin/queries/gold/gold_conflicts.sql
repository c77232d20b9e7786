WITH grouped AS (
    SELECT l1, l2,
        count(*) AS n_lines,
        count(*) FILTER (related) AS n_related,
        min(line_no) AS first_line_no,
        first(related ORDER BY line_no) AS related
    FROM gold_pairs
    GROUP BY l1, l2
)
SELECT a.*,
    b.related AS reverse_related,
    a.n_related BETWEEN 1 AND a.n_lines - 1 OR coalesce(a.related != b.related, false) AS conflict
FROM grouped AS a
LEFT JOIN grouped AS b ON b.l1 = a.l2 AND b.l2 = a.l1 AND b.l1 != b.l2
WHERE a.n_lines > 1 OR b.related IS NOT NULL
