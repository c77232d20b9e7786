-- The ten largest inner products of every hundredth quantised vector, naively and for DuckDB.
WITH components AS (
    SELECT vec_id,
        generate_subscripts(embedding, 1) AS axis,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components AS q
    JOIN components AS c USING (axis)
    WHERE q.vec_id % 100 = 0 AND c.vec_id != q.vec_id
    GROUP BY ALL
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM products
QUALIFY rank <= 10
