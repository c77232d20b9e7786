SELECT line_no, f[1] AS w1, f[2] AS w2, s1.lexeme AS l1, s2.lexeme AS l2,
    lower(f[3]) = 'true' AS related
FROM (SELECT line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM gold_lines)
JOIN stems AS s1 ON s1.word = f[1]
JOIN stems AS s2 ON s2.word = f[2]
WHERE len(f) = 3
