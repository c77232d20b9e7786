SELECT head AS lexeme,
    count(*) FILTER (a > 0) AS n_early,
    count(*) FILTER (b > 0) AS n_late,
    count(*) FILTER (a > 0 AND b > 0) AS n_shared,
    sum(a * b) / (sqrt(sum(a * a)) * sqrt(sum(b * b))) AS cosine
FROM (
    SELECT head, feature,
        sum(if(year < 1950, n, 0))::DOUBLE AS a,
        sum(if(year >= 1950, n, 0))::DOUBLE AS b
    FROM tokens
    JOIN year_entries USING (line_id)
    WHERE kept
    GROUP BY head, feature
)
GROUP BY head
HAVING n_early > 0 AND n_late > 0
