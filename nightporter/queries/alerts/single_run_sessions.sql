-- The sessions in the store after the run of 2025-03-21 00:04, on the instances that it touched.
WITH batch AS (
    SELECT logon_time, login, instance, client
    FROM candidate_admin_logins
    WHERE logon_time >= '2025-03-20 23:59:00' AND logon_time < '2025-03-21 00:04:00'
),
newer AS (
    SELECT logon_time, login, instance, client
    FROM logon_records SEMI JOIN batch USING (instance)
    WHERE batch_time > '2025-03-20 23:59:00'
)
SELECT
    TIMESTAMP '2025-03-21 00:04:00' AS run_time, instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM (FROM batch UNION ALL FROM newer)
GROUP BY ALL
