SELECT
    batch_time, login, client,
    list_sort(list(DISTINCT instance)) AS instances, count(DISTINCT instance) AS instance_count,
    count(DISTINCT record_id) AS logins, min(logon_time) AS start_ts, max(logon_time) AS finish_ts
FROM store_logon_records
GROUP BY ALL
HAVING instance_count >= 5
