SELECT instance, login, count(DISTINCT record_id) AS logins, max(logon_time) AS last_login
FROM parse_login_events
GROUP BY ALL
