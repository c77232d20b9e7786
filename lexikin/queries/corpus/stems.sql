-- Porter's algorithm, step by step. "w" is the word so far, and "base" what precedes a suffix.
WITH shapes AS (
    SELECT *,
        '^(?:[aeiou]|[^aeiou][^aeiouy]*[aeiouy])[aeiou]*' AS has_vowel,
        has_vowel || '[^aeiou]' AS m_above_0,
        m_above_0 || '[^aeiouy]*[aeiouy][aeiou]*[^aeiou]' AS m_above_1,
        '^[^aeiou][^aeiouy]*[aeiouy][^aeiouwxy]$' AS short
    FROM spellings
), step_1a AS MATERIALIZED (
    SELECT *, CASE
        WHEN regexp_matches(spelling, '(sses|ies)$') THEN left(spelling, -2)
        WHEN regexp_matches(spelling, '[^s]s$') THEN left(spelling, -1)
        ELSE spelling
    END AS w
    FROM shapes
), step_1b AS MATERIALIZED (
    SELECT * EXCLUDE (base) REPLACE (CASE
        WHEN w LIKE '%eed' THEN if(regexp_matches(left(w, -3), m_above_0), left(w, -1), w)
        WHEN base = w OR NOT regexp_matches(base, has_vowel) THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') OR regexp_matches(base, short) THEN base || 'e'
        WHEN base[-1] = base[-2]
            AND regexp_matches(base, '([^aeiouylsz]|([^aeiouy]|(^|[aeiou])y)(yy)+)$')
            THEN left(base, -1)
        ELSE base
    END AS w)
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM step_1a)
), step_1c AS MATERIALIZED (
    SELECT * REPLACE (
        if(w LIKE '%y' AND regexp_matches(left(w, -1), has_vowel), left(w, -1) || 'i', w) AS w
    )
    FROM step_1b
), step_2 AS MATERIALIZED (
    SELECT * EXCLUDE (rules, suffix, base)
        REPLACE (
            if(suffix != '' AND regexp_matches(base, m_above_0), base || rules[suffix], w) AS w
        )
    FROM (
        SELECT *,
            MAP {
                'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
                'bli': 'ble', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
                'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
                'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble',
                'logi': 'log'
            } AS rules,
            regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS suffix,
            left(w, length(w) - length(suffix)) AS base
        FROM step_1c
    )
), step_3 AS MATERIALIZED (
    SELECT * EXCLUDE (rules, suffix, base)
        REPLACE (
            if(suffix != '' AND regexp_matches(base, m_above_0), base || rules[suffix], w) AS w
        )
    FROM (
        SELECT *,
            MAP {
                'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '',
                'ness': ''
            } AS rules,
            regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS suffix,
            left(w, length(w) - length(suffix)) AS base
        FROM step_2
    )
), step_4 AS MATERIALIZED (
    SELECT * EXCLUDE (base) REPLACE (if(regexp_matches(base, m_above_1), base, w) AS w)
    FROM (
        SELECT *, regexp_replace(
            w,
            '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion'
                || '|ou|ism|ate|iti|ous|ive|ize)$',
            '\1'
        ) AS base
        FROM step_3
    )
), step_5a AS MATERIALIZED (
    SELECT * EXCLUDE (base)
        REPLACE (
            if(regexp_matches(base, m_above_0) AND NOT regexp_matches(base, short), base, w) AS w
        )
    FROM (SELECT *, regexp_replace(w, 'e$', '') AS base FROM step_4)
)
SELECT word, CASE
    WHEN length(spelling) <= 2 THEN spelling
    WHEN w LIKE '%ll' AND regexp_matches(w, m_above_1) THEN left(w, -1)
    ELSE w
END AS lexeme
FROM step_5a
