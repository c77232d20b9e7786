-- let corpus = corpus_without_first_file
SELECT lexeme, feature, count_lf, count_l, count_f FROM run_counts
