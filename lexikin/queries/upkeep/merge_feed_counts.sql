-- let corpus = corpus_and_feed
SELECT lexeme, feature, count_lf, count_l, count_f, last_batch
FROM run_counts
JOIN (
    SELECT head AS lexeme, feature, max(line_id)::INTEGER AS last_batch
    FROM tokens
    GROUP BY head, feature
) USING (lexeme, feature)
