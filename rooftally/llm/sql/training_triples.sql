WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable AS anchor JOIN usable AS other ON len(anchor.vector) = len(other.vector)
    WHERE anchor.vec_id % 50 = 0 AND anchor.vec_id != other.vec_id
), positive AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY negative.score DESC, negative.vec_id)::INT AS rank,
    negative.vec_id AS negative_id, positive.score AS positive_score, negative.score AS negative_score
FROM positive JOIN scored AS negative USING (anchor_id)
WHERE NOT negative.is_alike AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
