SELECT word, lower(word) AS spelling FROM written_words
