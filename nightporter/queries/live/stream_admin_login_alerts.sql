SELECT *
FROM as_run_events__alerts_on__live_sessions
