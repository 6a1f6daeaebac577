SELECT
    batch_time, instance, login, client, verdict,
    count(event_timestamp) AS event_count,
    count(*) FILTER (severity = 'ERR') AS error_count,
    min(event_timestamp) AS first_event_at
FROM session_verdicts
LEFT JOIN monitor_events
    ON upper(event_source) = instance
    AND event_timestamp BETWEEN start_ts AND finish_ts + INTERVAL 30 MINUTE
    AND module_name IS DISTINCT FROM 'AdminLogins'
WHERE verdict <> 'expected'
GROUP BY ALL
