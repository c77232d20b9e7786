-- Per run and pair, the union of both sides' features, with the four associations of each side.
WITH first_side AS (
    SELECT run, l1, l2, feature, [freq, prob, pmi, ttest] AS a
    FROM compared_pairs JOIN compared_vectors ON lexeme = l1
), second_side AS (
    SELECT run, l1, l2, feature, [freq, prob, pmi, ttest] AS b
    FROM compared_pairs JOIN compared_vectors ON lexeme = l2
)
SELECT run, l1, l2, feature,
    a IS NOT NULL AS has1,
    b IS NOT NULL AS has2,
    coalesce(a, [0, 0, 0, 0]) AS values1,
    coalesce(b, [0, 0, 0, 0]) AS values2
FROM first_side
FULL JOIN second_side USING (run, l1, l2, feature)
