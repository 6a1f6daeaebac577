SELECT
    logon_time::DATE AS login_date, instance, login, client,
    count(DISTINCT record_id) AS logins,
    min(logon_time) AS first_login,
    max(logon_time) AS last_login,
    count(DISTINCT record_id) FILTER (collected_at::DATE > logon_time::DATE) AS late_logins,
    max(collected_at::DATE) AS last_delivery
FROM audit_events
WHERE action = 'LGIS'
GROUP BY ALL
