-- let corpus = word_triples
SELECT * FROM assoc_measures
