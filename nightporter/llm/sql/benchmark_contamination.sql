WITH texts AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL),
windows AS (
    SELECT
        doc_id, item_id, width,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
    FROM texts JOIN widths ON width > 0 AND (item_id IS NULL OR width = least(len(words), 10))
),
hits AS (
    SELECT d.doc_id, i.item_id::TEXT AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.item_id IS NULL AND i.item_id IS NOT NULL
)
SELECT
    doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
