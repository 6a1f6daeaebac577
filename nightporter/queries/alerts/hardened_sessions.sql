SELECT
    time_bucket(INTERVAL 4 MINUTE, logon_time) + INTERVAL 4 MINUTE AS run_time,
    instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS login_attempts
FROM events_in__stripped_records ANTI JOIN non_admin_roster USING (instance, login)
WHERE action = 'LGIS' AND login NOT IN ('CORP\SVC_SQL', 'CORP\SVC_AGENT')
GROUP BY ALL
