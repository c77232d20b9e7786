SELECT *, count_l::DOUBLE / sum(count_l) OVER (PARTITION BY decade) AS share
FROM (
    SELECT lexeme, year // 10 * 10 AS decade, sum(n)::BIGINT AS count_l
    FROM tokens
    JOIN year_entries USING (line_id)
    GROUP BY ALL
)
