-- Each token of each valid line, with its own stem and that of its head.
SELECT t.*,
    own.lexeme,
    own.lexeme || '-' || label AS feature,
    above.lexeme AS head,
    coalesce(head != '' AND NOT contains(head || feature, ','), false) AS kept
FROM (
    SELECT * EXCLUDE (parts),
        parts[token_no][1] AS word,
        parts[token_no][3] AS label,
        parts[token_no][4]::INTEGER AS head_index,
        parts[nullif(head_index, 0)][1] AS head_word
    FROM (
        SELECT run, line_id, total_count, parts, generate_subscripts(parts, 1) AS token_no
        FROM checked_lines
        WHERE reason IS NULL
    )
) AS t
JOIN stems AS own ON own.word = t.word
LEFT JOIN stems AS above ON above.word = t.head_word
