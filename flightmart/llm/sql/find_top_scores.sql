WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.components, candidate.components)]), 0)
            ::BIGINT AS score
    FROM vectors AS query
    JOIN vectors AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
