-- The sessions of every run from the records collected by its time, before any roster applies.
SELECT
    run_time, instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM personal_logins JOIN covering_runs USING (logon_time)
WHERE collected_at <= run_time
GROUP BY ALL
