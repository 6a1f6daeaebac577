SELECT *
FROM as_events__daily_alerts
