WITH ranked AS (
    SELECT measure_name, related,
        rank() OVER (PARTITION BY measure_name ORDER BY value)
            + (count(*) OVER (PARTITION BY measure_name, value) - 1) / 2 AS midrank
    FROM vector_values
    JOIN judged_pairs USING (l1, l2)
    WHERE isfinite(value)
), areas AS (
    SELECT measure_name,
        count(*) FILTER (related) AS n_related,
        count(*) FILTER (NOT related) AS n_unrelated,
        (sum(midrank) FILTER (related) - n_related * (n_related + 1) / 2)
            / nullif(n_related * n_unrelated, 0) AS auc
    FROM measure_names
    LEFT JOIN ranked USING (measure_name)
    GROUP BY measure_name
)
SELECT *,
    (row_number() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC NULLS LAST, measure_name))::INTEGER
        AS rank_no
FROM areas
