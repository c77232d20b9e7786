-- Each token's climb to each of its ancestors, as it reads upwards and as it reads downwards.
WITH RECURSIVE sized AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS n_tokens FROM tokens
), climbs AS (
    SELECT line_id, total_count, token_no AS start, lexeme AS own, token_no AS reached, lexeme,
        label, head_index, 0 AS depth, []::VARCHAR[] AS up, []::VARCHAR[] AS down
    FROM sized
    UNION ALL
    SELECT c.line_id, c.total_count, start, own, t.token_no, t.lexeme, t.label, t.head_index,
        depth + 1, up || ['<' || c.label, t.lexeme], ['>' || c.label, c.lexeme] || down
    FROM climbs AS c
    JOIN sized AS t ON t.line_id = c.line_id AND t.token_no = c.head_index
    WHERE depth < t.n_tokens
), rooted AS (
    SELECT * FROM climbs QUALIFY bool_or(head_index = 0) OVER (PARTITION BY line_id, start)
), occurrences AS (
    SELECT l1, l2, related, a.total_count, array_to_string((a.up || b.down)[:-2], ' ') AS path
    FROM rooted AS a
    JOIN rooted AS b ON a.line_id = b.line_id AND a.reached = b.reached AND a.start != b.start
    JOIN judged_pairs ON l1 = a.own AND l2 = b.own
    QUALIFY row_number() OVER (PARTITION BY a.line_id, a.start, b.start ORDER BY a.depth) = 1
)
SELECT l1, l2, related, path, count(*) AS n_occurrences, sum(total_count)::BIGINT AS count_path
FROM occurrences
GROUP BY ALL
