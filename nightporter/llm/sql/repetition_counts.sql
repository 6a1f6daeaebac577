-- The counts on which the quality rules fail a text outright.
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
triples AS (
    SELECT doc_id, place, [word, lead(word) OVER own, lead(word, 2) OVER own] AS triple
    FROM numbered
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM triples
    QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM repeated r WHERE r.doc_id = split.doc_id) AS n_repeat_words,
    n_words < 50 OR 2 * (SELECT count(DISTINCT place) FROM repeated r WHERE r.doc_id = split.doc_id)
        > n_words AS base_failed
FROM split
