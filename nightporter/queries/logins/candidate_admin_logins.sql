SELECT record_id, logon_time, login, instance, client
FROM candidate_records
