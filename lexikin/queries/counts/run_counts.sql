-- Each lexeme and feature of each run, with its three counts and both totals.
SELECT *,
    (sum(count_lf) OVER (PARTITION BY run, feature))::BIGINT AS count_f,
    (sum(count_lf) OVER (PARTITION BY run))::BIGINT AS count_all_f
FROM (
    SELECT run, head AS lexeme, feature, sum(total_count)::BIGINT AS count_lf
    FROM tokens
    WHERE kept
    GROUP BY run, head, feature
)
JOIN run_lexemes USING (run, lexeme)
