SELECT NULL::TIMESTAMP AS run_time, NULL::TEXT AS done_by, *
FROM monitor_events
UNION ALL BY NAME
SELECT 'live' AS done_by, *
FROM stream_admin_login_alerts
WHERE run_time <= '2025-03-15'
UNION ALL BY NAME
SELECT
    if(run_time IN ('2025-03-21 00:00', '2025-03-21 00:08'), 'scheduled', 'catch_up') AS done_by, *
FROM admin_login_alerts_sliding
WHERE run_time > '2025-03-15'
