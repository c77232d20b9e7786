-- let corpus = corpus_beside_feed
-- let assoc_measures = corpus_associations
SELECT unseen.lexeme, unseen.feature, count_feed,
    count(cosine)::INTEGER AS n_neighbours,
    count(prob)::INTEGER AS n_support,
    coalesce(sum(cosine * prob), 0) / sum(cosine) AS p_similar
FROM (
    SELECT lexeme, feature, count_lf AS count_feed
    FROM run_counts
    ANTI JOIN assoc_measures USING (lexeme, feature)
    WHERE run = 'feed'
) AS unseen
LEFT JOIN nearest_lexemes USING (lexeme)
LEFT JOIN assoc_measures AS known
    ON known.lexeme = neighbour AND known.feature = unseen.feature AND isfinite(prob)
GROUP BY ALL
