WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    asked.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY asked.vec_id
        ORDER BY list_dot_product(asked.vector, stored.vector) DESC, stored.vec_id
    )::INTEGER AS rank,
    stored.vec_id,
    list_dot_product(asked.vector, stored.vector)::BIGINT AS score
FROM vectors AS asked
JOIN vectors AS stored ON stored.vec_id <> asked.vec_id
WHERE asked.vec_id % 20 = 0
QUALIFY rank <= 20
