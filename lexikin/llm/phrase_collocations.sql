-- Each language's 2,000 strongest collocations, from every n-gram spelled out.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
), split_pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split_pieces GROUP BY lang
), ngrams AS (
    SELECT lang,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS gram
    FROM split_pieces, range(1, 4) AS widths(width)
), frequent AS (
    SELECT lang, gram, count(*) AS a FROM ngrams GROUP BY lang, gram HAVING a >= 10
), cuts AS (
    SELECT *, unnest(range(1, len(gram))) AS k FROM frequent
), scored AS (
    SELECT cuts.lang, cuts.gram, cuts.a, head.a AS l, rest.a AS r,
        (1000000::HUGEINT * cuts.a * cuts.a // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.gram = cuts.gram[:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.gram = cuts.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.gram ORDER BY score, k) = 1
), longer AS (
    SELECT lang, unnest([gram[:2], gram[2:]]) AS part, a FROM frequent WHERE len(gram) = 3
), kept AS (
    SELECT scored.*, array_to_string(gram, ' ') AS phrase
    FROM scored
    ANTI JOIN longer
        ON longer.lang = scored.lang AND part = gram AND 100 * longer.a >= 50 * scored.a
)
SELECT lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
