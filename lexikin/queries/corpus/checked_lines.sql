-- Each line with its fields, the fields of its tokens, and the reason if it is not valid.
SELECT *, CASE
    WHEN line IS NULL OR len(fields) < 3 THEN 'columns'
    WHEN list_bool_or([len(t) < 4 FOR t IN parts]) THEN 'token_fields'
    WHEN total_count IS NULL OR NOT regexp_full_match(fields[3], '[+-]?[0-9]+') THEN 'count'
    WHEN list_bool_or([NOT regexp_full_match(t[4], '[0-9]{1,9}') FOR t IN parts]) THEN 'head_index'
    WHEN len(parts) > 1 AND parts[-1][1] = '' THEN 'empty_tail'
END AS reason
FROM (
    SELECT *,
        [string_split(rtrim(t, '/'), '/') FOR t IN string_split(rtrim(fields[2], ' '), ' ')]
            AS parts,
        try_cast(fields[3] AS BIGINT) AS total_count
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM corpus)
)
