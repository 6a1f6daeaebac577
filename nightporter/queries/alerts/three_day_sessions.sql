SELECT
    instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM candidate_admin_logins
GROUP BY (logon_time::DATE - DATE '1970-01-01') // 3, instance, login, client
