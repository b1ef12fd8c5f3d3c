-- The phrases of up to five words that a language has at least 100 times. The empty one occurs once per word.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, unnest([words[start + 1 : start + size] FOR start IN range(len(words)) IF start + size <= len(words)])
               AS words
    FROM split, range(6) AS sizes(size)
)
SELECT lang, words, array_to_string(words, ' ') AS phrase, count() AS times
FROM occurrences
GROUP BY lang, words
HAVING times >= 100
