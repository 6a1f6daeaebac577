-- Each event time with the runs that cover it.
SELECT DISTINCT logon_time, time_bucket(INTERVAL 4 MINUTE, logon_time) + ahead AS run_time
FROM audit_events, unnest([INTERVAL 4 MINUTE, INTERVAL 8 MINUTE]) AS steps (ahead)
WHERE logon_time >= run_time - INTERVAL 5 MINUTE
