-- The baseline columns of the language model scores, for DuckDB. The empty word ends each text.
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        SELECT doc_id,
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS lowered,
            -- CRC-32 of the id, bit by bit.
            xor(4294967295, list_reduce(
                flatten([
                    [(ascii(letter) >> n) & 1 FOR n IN range(8)]
                    FOR letter IN string_split(doc_id::VARCHAR, '')
                ]),
                lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384),
                4294967295
            )) % 10 = 0 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(c, 0) + 0.1) / (SELECT coalesce(sum(c), 0) + 0.1 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
