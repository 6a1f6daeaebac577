SELECT record_id, logon_time, login, instance, client
FROM audit_events
WHERE action = 'LGIS'
