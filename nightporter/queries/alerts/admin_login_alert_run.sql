SELECT *
FROM as_events__alerts_on__single_run_sessions
