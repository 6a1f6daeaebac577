SELECT event_source, module_name, event_timestamp, severity, description, is_sms
FROM $input
