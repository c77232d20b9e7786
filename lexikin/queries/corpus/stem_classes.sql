SELECT lexeme,
    list(word ORDER BY word) AS words,
    first(word ORDER BY n DESC, word) AS display_word,
    max(n)::BIGINT AS display_count,
    sum(n)::BIGINT AS count_l
FROM (SELECT lexeme, word, sum(total_count) AS n FROM tokens GROUP BY lexeme, word)
GROUP BY lexeme
