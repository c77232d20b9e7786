WITH RECURSIVE edges AS (
    SELECT unnest([l1, l2]) AS here, unnest([l2, l1]) AS there FROM judged_pairs WHERE related
), reach AS (
    SELECT here AS lexeme, here AS other FROM edges
    UNION
    SELECT lexeme, there FROM reach JOIN edges ON here = other
), members AS (
    SELECT lexeme, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY lexeme
)
SELECT *, (
    SELECT count(*)
    FROM judged_pairs
    JOIN members AS a ON a.lexeme = l1
    JOIN members AS b ON b.lexeme = l2
    WHERE NOT related AND a.group_name = own.group_name AND b.group_name = own.group_name
) AS n_unrelated_inside
FROM members AS own
