SELECT cut::INTEGER AS n_neighbours,
    count(*) AS n_found,
    count(*) FILTER (related) AS n_related,
    n_related / n_found AS precision_true,
    n_related::DOUBLE / (SELECT count(*) FROM judged_pairs WHERE related AND l1 != l2)
        AS recall_true
FROM judged_pairs
JOIN nearest_lexemes ON lexeme = l1 AND neighbour = l2
JOIN range(1, 11) AS cuts(cut) ON rank_no <= cut
GROUP BY cut
