WITH clients AS (
    SELECT client, count(*) AS sessions, count(DISTINCT login) AS logins
    FROM unexplained_sessions
    GROUP BY ALL
)
SELECT
    clients.*,
    count(DISTINCT e.personnel_id) AS owners,
    if(owners = 1, min(e.personnel_id), NULL) AS personnel_id
FROM clients
LEFT JOIN allow_list_entries e
    ON replace(client_pattern, '%', '') <> '' AND regexp_full_match(client, regex)
GROUP BY client, sessions, logins
