WITH RECURSIVE edges AS (
    SELECT unnest([l1, l2]) AS here, unnest([l2, l1]) AS there FROM similar_lexeme_pairs
), reach AS (
    SELECT lexeme, lexeme AS other FROM profiles
    UNION
    SELECT lexeme, there FROM reach JOIN edges ON here = other
)
SELECT lexeme, min(other) AS component, count(*) AS component_size FROM reach GROUP BY lexeme
