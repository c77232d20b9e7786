-- Every two profiles that share a feature, in both orders.
SELECT a.lexeme AS l1, b.lexeme AS l2,
    count(*) AS n_shared,
    sum(a.pmi * b.pmi) / first(a.length * b.length) AS cosine,
    sum(least(a.pmi, b.pmi)) / (first(a.mass + b.mass) - sum(least(a.pmi, b.pmi))) AS jaccard
FROM profiles AS a
JOIN profiles AS b ON a.feature = b.feature AND a.lexeme != b.lexeme
GROUP BY l1, l2
