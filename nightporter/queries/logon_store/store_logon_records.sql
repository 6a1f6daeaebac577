SELECT batch_time, record_id, logon_time, login, instance, client
FROM batched_candidates
