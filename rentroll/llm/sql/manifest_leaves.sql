-- Each document's leaf, and the one that is presented for it: lowercased where 3 divides the CRC-32 of its id.
WITH versions AS (
    SELECT *,
           xor(4294967295, list_reduce(
               [ascii(digit)::BIGINT FOR digit IN split(doc_id::VARCHAR, '')],
               lambda crc, byte: list_reduce(
                   range(8), lambda rest, step: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)
               ),
               4294967295
           )) AS checksum,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowercased
    FROM documents
), hashed AS (
    SELECT doc_id, lang, [
        sha256(array_to_string([
            coalesce(strlen(field) || ':' || field, '-')
            FOR field IN [doc_id::VARCHAR, source, lang, n_chars::VARCHAR, version]
        ], ''))
        FOR version IN [text, if(checksum % 3 = 0, lowercased, text)]
    ] AS digests
    FROM versions
)
SELECT doc_id, lang, row_number() OVER (PARTITION BY lang ORDER BY doc_id) - 1 AS rank,
       digests[1] AS leaf, digests[2] AS presented
FROM hashed
