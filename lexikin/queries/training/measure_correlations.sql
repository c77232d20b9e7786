WITH points AS (
    SELECT a.measure_name AS measure1, b.measure_name AS measure2, a.value AS x, b.value AS y
    FROM vector_values AS a
    JOIN vector_values AS b USING (vector_id)
    WHERE isfinite(x) AND isfinite(y)
)
SELECT measure1, measure2,
    count(x) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT a.measure_name AS measure1, b.measure_name AS measure2
    FROM measure_names AS a
    JOIN measure_names AS b ON a.measure_name < b.measure_name
)
LEFT JOIN points USING (measure1, measure2)
GROUP BY measure1, measure2
