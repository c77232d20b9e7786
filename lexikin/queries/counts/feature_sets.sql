-- The features of each lexeme that has any.
SELECT lexeme, list(feature) AS features FROM lexeme_feature_counts GROUP BY lexeme
