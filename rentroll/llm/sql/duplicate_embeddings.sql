WITH RECURSIVE directed AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([isfinite(component) IS TRUE FOR component IN embedding])
      AND list_bool_or([component <> 0 FOR component IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM directed a JOIN directed b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count() FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
