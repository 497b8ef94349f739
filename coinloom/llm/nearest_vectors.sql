WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
),
scored AS (
    SELECT query.vec_id AS query_id, hit.vec_id,
        list_inner_product(query.weights, hit.weights)::BIGINT AS score
    FROM vectors AS query
    JOIN vectors AS hit ON hit.vec_id != query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
