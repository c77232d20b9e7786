SELECT line_id, token_no::INTEGER AS token_no, head AS lexeme, feature, total_count
FROM tokens
WHERE kept
