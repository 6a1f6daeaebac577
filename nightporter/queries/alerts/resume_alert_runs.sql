SELECT *
FROM monitor_events
UNION ALL
SELECT *
FROM as_events__admin_login_alerts_sliding
