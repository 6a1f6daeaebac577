SELECT *
FROM audit_log
WHERE log_name = 'Application' AND provider_name = 'MSSQL$NODE' AND windows_event_id = 33205
