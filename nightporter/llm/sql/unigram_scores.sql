-- The counts and the unigram score that the class-based model reports beside its own score.
WITH tokens AS (
    SELECT
        doc_id,
        crc32(doc_id::TEXT) % 5 = 1 AS held_out,
        unnest(regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
