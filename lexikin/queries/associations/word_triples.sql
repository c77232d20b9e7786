-- A corpus line for every three words in a row of an English document.
SELECT '' AS run, 0 AS line_id, 0 AS file_id,
    concat_ws(
        chr(9), w[i], format('{}/X/prev/2 {}/X/ROOT/0 {}/X/next/2', w[i - 1], w[i], w[i + 1]), '1'
    ) AS line
FROM (
    SELECT w, unnest(range(2, len(w))) AS i
    FROM (
        SELECT [lower(x) FOR x IN regexp_extract_all(text, '[A-Za-z]+')] AS w
        FROM documents
        WHERE lang = 'en'
    )
)
