SELECT
    logon_time::DATE::TIMESTAMP AS batch_time, instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM candidate_admin_logins
GROUP BY ALL
