-- Each distinct request with the stems of its words.
SELECT DISTINCT request_id, a.lexeme AS l1, b.lexeme AS l2
FROM pair_requests
LEFT JOIN stems AS a ON a.word = word1
LEFT JOIN stems AS b ON b.word = word2
