SELECT
    e.login, personnel_id, client_pattern, copies,
    count(*) FILTER (regexp_full_match(client, regex)) AS sessions,
    max(finish_ts) FILTER (regexp_full_match(client, regex)) AS last_used,
    CASE
        WHEN personnel_id IS NULL OR '' IN (coalesce(e.login, ''), coalesce(client_pattern, ''))
            THEN 'incomplete'
        WHEN regex IS NULL THEN 'bad_pattern'
        WHEN replace(client_pattern, '%', '') = '' THEN 'any_client'
        WHEN sessions = 0 THEN 'unused'
        ELSE 'used'
    END AS status
FROM (SELECT *, count(*) AS copies FROM allow_list_entries GROUP BY ALL) e
LEFT JOIN logon_sessions s ON s.login = e.login
GROUP BY e.login, personnel_id, client_pattern, copies, regex
