SELECT
    run_time, client, count(DISTINCT record_id) AS failures,
    count(DISTINCT login) AS logins, count(DISTINCT instance) AS instances
FROM audit_events JOIN covering_runs USING (logon_time)
WHERE action = 'LGIF' AND collected_at <= run_time
GROUP BY ALL
HAVING logins >= 10
