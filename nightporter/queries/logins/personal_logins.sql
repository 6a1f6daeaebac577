SELECT *
FROM audit_events
WHERE action = 'LGIS' AND login NOT IN ('CORP\SVC_SQL', 'CORP\SVC_AGENT')
