SELECT record_id, time_created, machine_name
FROM actions_in__watched_records
WHERE action = 'LGIS'
