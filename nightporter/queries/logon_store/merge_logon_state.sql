WITH newest AS (SELECT instance, max(batch_time) AS batch_time FROM batched_candidates GROUP BY ALL)
SELECT batch_time, logon_time, login, instance, client
FROM batched_candidates SEMI JOIN newest USING (instance, batch_time)
UNION ALL
SELECT r.* EXCLUDE (logon_id)
FROM logon_records r ANTI JOIN newest n ON n.instance = r.instance AND n.batch_time >= r.batch_time
