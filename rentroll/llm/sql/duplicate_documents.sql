-- Every two texts that share a shingle are compared, without signatures.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x09-\x0D\x1C-\x1F\x85\pZ]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, greatest(len(words) - 4, 1) AS size, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), shingles AS (
    SELECT doc_id, size,
           [word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text]
               AS shingle
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place < size
), bags AS (
    SELECT *, count() AS times FROM shingles GROUP BY ALL
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, a.size + b.size AS sizes, sum(least(a.times, b.times)) AS shared
    FROM bags a JOIN bags b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT doc_id, other FROM overlap WHERE shared / (sizes - shared) >= 0.8
    UNION
    SELECT a.doc_id, b.doc_id FROM documents a JOIN documents b USING (text)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, min(reached) AS cluster_id, doc_id = min(reached) AS kept FROM reach GROUP BY doc_id
