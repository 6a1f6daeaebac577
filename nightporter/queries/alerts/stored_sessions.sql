SELECT
    instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM logon_records
GROUP BY ALL
