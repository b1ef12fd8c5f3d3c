-- uses: frequent_phrases
WITH cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut
    FROM frequent_phrases own
    WHERE NOT EXISTS (
        FROM frequent_phrases longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.times >= own.times
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), weakest AS (
    SELECT DISTINCT ON (own.lang, own.phrase)
           own.lang, own.phrase, own.times AS a, head.times AS l, tail.times AS r, total.times AS n,
           (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts own
    JOIN frequent_phrases head ON head.lang = own.lang AND head.words = own.words[: cut]
    JOIN frequent_phrases tail ON tail.lang = own.lang AND tail.words = own.words[cut + 1 :]
    JOIN frequent_phrases total ON total.lang = own.lang AND len(total.words) = 0
    ORDER BY score, cut
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
