SELECT
    i.record_id, i.logon_time, i.login, i.instance, i.client, i.connection_id,
    min(o.logon_time) AS logout_time,
    min(date_diff('second', i.logon_time, o.logon_time)) AS duration_seconds
FROM candidate_records i
LEFT JOIN audit_events o
    ON o.action = 'LGO' AND o.instance = i.instance AND o.connection_id = i.connection_id
    AND o.logon_time BETWEEN i.logon_time AND i.logon_time + INTERVAL 12 HOUR
GROUP BY ALL
