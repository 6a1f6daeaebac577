SELECT
    run_time, login, client, verdict,
    event_source, module_name, event_timestamp, severity, description, is_sms
FROM worded__verdicts_on__hardened_sessions
WHERE verdict <> 'expected'
