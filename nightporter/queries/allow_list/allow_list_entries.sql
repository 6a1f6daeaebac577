-- The list in upper case. A pattern's regex spells each character as a code point; null if broken.
WITH tokenized AS (
    SELECT
        upper(login) AS login,
        personnel_id,
        upper(client_pattern) AS client_pattern,
        regexp_extract_all(upper(client_pattern), '(?s)\[[^\]]*\]|.') AS tokens
    FROM known_admins
)
SELECT
    login,
    personnel_id,
    client_pattern,
    CASE WHEN NOT list_has_any(tokens, ['[', '[]', '[^]']) THEN '(?s)' || array_to_string([
        CASE
            WHEN token = '%' THEN '.*'
            WHEN token = '_' THEN '.'
            WHEN length(token) = 1 THEN printf('\x{%x}', unicode(token))
            -- No client holds a line feed, which keeps a class from being empty.
            ELSE if(token[2] = '^', '[^\n', '[\n') || array_to_string([
                printf('\x{%x}-\x{%x}', unicode(item[1]), unicode(item[-1]))
                FOR item IN regexp_extract_all(token[if(token[2] = '^', 3, 2):-2], '(?s).-.|.')
                IF item[1] <= item[-1]
            ], '') || ']'
        END
        FOR token IN tokens
    ], '') END AS regex
FROM tokenized
