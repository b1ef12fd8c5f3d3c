-- uses: manifest_leaves
-- Every level of every tree is one list. A step of a proof is a run, with * in the place of the node that is proved.
WITH RECURSIVE levels(lang, height, nodes) AS (
    SELECT lang, 0, list(leaf ORDER BY rank) FROM manifest_leaves GROUP BY lang
    UNION ALL
    SELECT lang, height + 1,
           [sha256(array_to_string(nodes[start + 1 : start + 8], '')) FOR start IN range(0, len(nodes), 8)]
    FROM levels WHERE len(nodes) > 1
), subroots AS (
    SELECT lang, nodes[1] AS subroot, row_number() OVER (ORDER BY lang NULLS FIRST) - 1 AS lang_rank
    FROM levels WHERE len(nodes) = 1
), top_levels(height, nodes) AS (
    SELECT 0, list(subroot ORDER BY lang_rank) FROM subroots
    UNION ALL
    SELECT height + 1, [sha256(array_to_string(nodes[start + 1 : start + 8], '')) FOR start IN range(0, len(nodes), 8)]
    FROM top_levels WHERE len(nodes) > 1
), placed AS (
    SELECT l.*, subroot, lang_rank FROM manifest_leaves l JOIN subroots s ON s.lang IS NOT DISTINCT FROM l.lang
), climbs AS (
    SELECT doc_id, 0 AS tree, height, rank >> 3 * height AS place, nodes
    FROM placed JOIN levels ON levels.lang IS NOT DISTINCT FROM placed.lang
    UNION ALL
    SELECT doc_id, 1, height, lang_rank >> 3 * height, nodes FROM placed, top_levels
), proofs AS (
    SELECT doc_id, list(
        array_to_string(nodes[place // 8 * 8 + 1 : place] || ['*'] || nodes[place + 2 : place // 8 * 8 + 8], '')
        ORDER BY tree, height
    ) AS steps
    FROM climbs WHERE len(nodes) > 1 GROUP BY doc_id
)
SELECT doc_id, leaf, subroot, nodes[1] AS root,
       sha256(replace(array_to_string(coalesce(steps, []), ''), '*', '')) AS proof_sha256,
       list_reduce(coalesce(steps, []), lambda digest, run: sha256(replace(run, '*', digest)), presented) AS folded_root,
       folded_root = root AS verified
FROM placed LEFT JOIN proofs USING (doc_id) JOIN top_levels ON len(nodes) = 1
