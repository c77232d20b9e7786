-- let pair_vectors = corpus_vectors
SELECT * EXCLUDE (vector_id) FROM training_rows
