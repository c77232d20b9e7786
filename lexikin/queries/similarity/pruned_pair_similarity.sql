-- let compared_vectors = vectors_without_rare_features
SELECT * FROM pair_similarity
