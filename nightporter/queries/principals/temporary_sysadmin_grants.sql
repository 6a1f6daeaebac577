WITH periods AS (
    SELECT
        *,
        valid_from IS DISTINCT FROM lag(valid_to) OVER principal AS opens,
        valid_to IS DISTINCT FROM lead(valid_from) OVER principal AS closes
    FROM principal_history
    WHERE is_sysadmin = 1
    WINDOW principal AS (PARTITION BY server_name, principal_id ORDER BY version_no)
),
grants AS (
    SELECT
        server_name, principal_id, a.valid_from AS granted_at, min(b.valid_to) AS revoked_at,
        upper(a.principal_name) AS login
    FROM periods a JOIN periods b USING (server_name, principal_id)
    WHERE a.opens AND b.closes AND b.version_no >= a.version_no
    GROUP BY ALL
)
SELECT g.*, count(DISTINCT record_id) AS logins, count(DISTINCT client) AS clients
FROM grants g
LEFT JOIN parse_login_events e
    ON e.login = g.login AND instance = upper(server_name)
    AND logon_time >= granted_at AND logon_time < revoked_at
WHERE revoked_at <= granted_at + INTERVAL 24 HOUR
GROUP BY ALL
