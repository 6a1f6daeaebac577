SELECT event_source, module_name, event_timestamp, severity, description, is_sms
FROM daily_alerts
WHERE personnel_id IS NOT NULL
