SELECT DISTINCT record_id, logon_time, login, instance, client, collected_at
FROM candidate_records
