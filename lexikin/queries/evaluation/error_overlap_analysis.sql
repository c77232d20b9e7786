WITH word_features AS (
    SELECT word, features FROM stems JOIN feature_sets USING (lexeme)
), mistakes AS (
    SELECT p.*, coalesce(a.features, []) AS features1, coalesce(b.features, []) AS features2
    FROM usable_predictions AS p
    LEFT JOIN word_features AS a ON a.word = word1
    LEFT JOIN word_features AS b ON b.word = word2
    WHERE predicted != related
)
SELECT prediction_id, model_name, word1, word2, outcome,
    len(list_intersect(features1, features2)) AS n_shared,
    len(features1) + len(features2) - 2 * n_shared AS n_symdiff,
    list_sort(list_intersect(features1, features2)) AS shared_features
FROM mistakes
