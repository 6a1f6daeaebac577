SELECT record_id, time_created, machine_name
FROM watched_records
