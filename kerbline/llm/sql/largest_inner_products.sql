WITH steps AS (
    SELECT vec_id, [floor(64 * x::double) FOR x IN embedding] AS embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        list_dot_product(query.embedding, other.embedding)::bigint AS score
    FROM steps AS query
    JOIN steps AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::int AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 20
