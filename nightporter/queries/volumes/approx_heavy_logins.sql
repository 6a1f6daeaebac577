SELECT
    source_kind, source_name, count(*) AS logins,
    (SELECT count(*) FROM parse_login_events) AS total_logins
FROM (
    SELECT 'login' AS source_kind, login AS source_name FROM parse_login_events
    UNION ALL
    SELECT 'client', client FROM parse_login_events
)
GROUP BY source_kind, source_name
HAVING count(*) * 2000 >= (SELECT count(*) FROM parse_login_events)
