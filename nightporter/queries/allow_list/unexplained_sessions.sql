SELECT batch_time, instance, login, client, finish_ts
FROM sessions_known_admin
GROUP BY ALL
HAVING count(personnel_id) = 0
