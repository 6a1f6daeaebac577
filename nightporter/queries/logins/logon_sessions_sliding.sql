SELECT
    run_time, instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM candidate_admin_logins JOIN covering_runs USING (logon_time)
GROUP BY ALL
