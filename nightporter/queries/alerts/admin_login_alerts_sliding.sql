SELECT *
FROM as_run_events__alerts_on__logon_sessions_sliding
