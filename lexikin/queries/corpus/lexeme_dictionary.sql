SELECT word, lexeme
FROM stems
WHERE word IN (SELECT word FROM tokens)
    OR word IN (SELECT fields[1] FROM checked_lines WHERE reason IS NULL)
