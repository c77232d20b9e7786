-- The form in which each word is stemmed.
SELECT word, word AS spelling FROM written_words
