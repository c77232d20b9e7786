WITH RECURSIVE edges AS MATERIALIZED (
    SELECT lexeme AS source, head AS target,
        sum(total_count) / sum(sum(total_count)) OVER (PARTITION BY lexeme) AS share
    FROM tokens
    WHERE kept AND total_count > 0
    GROUP BY lexeme, head
), nodes AS MATERIALIZED (
    SELECT lexeme, lexeme NOT IN (SELECT source FROM edges) AS dangling, count(*) OVER () AS n
    FROM (SELECT DISTINCT unnest([source, target]) AS lexeme FROM edges)
), ranks AS (
    SELECT 0 AS iteration, lexeme, dangling, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, lexeme, dangling, n,
        0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + sum(if(dangling, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow
        FROM ranks JOIN edges ON source = lexeme
        GROUP BY target
    ) ON target = lexeme
    WHERE iteration < 20
)
SELECT lexeme, score FROM ranks WHERE iteration = 20
