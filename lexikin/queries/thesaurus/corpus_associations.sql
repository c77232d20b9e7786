-- The associations of the corpus alone, where the feed is counted beside it.
SELECT lexeme, feature, freq, prob, pmi, ttest FROM run_associations WHERE run = 'corpus'
