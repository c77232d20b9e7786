-- let spellings = lowercase_spellings
SELECT * FROM pair_similarity
