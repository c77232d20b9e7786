-- The count of each lexeme in each run, and the run's total.
SELECT run, lexeme,
    sum(total_count)::BIGINT AS count_l,
    (sum(sum(total_count)) OVER (PARTITION BY run))::BIGINT AS count_all_l
FROM tokens
GROUP BY run, lexeme
