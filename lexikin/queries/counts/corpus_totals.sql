SELECT
    (SELECT coalesce(sum(count_l), 0)::BIGINT FROM lexeme_counts) AS count_all_l,
    (SELECT coalesce(sum(count_f), 0)::BIGINT FROM feature_counts) AS count_all_f,
    (SELECT count(*) FROM lexeme_counts) AS n_lexemes,
    (SELECT count(*) FROM feature_counts) AS n_features,
    (SELECT count(*) FROM lexeme_feature_counts) AS n_pairs
