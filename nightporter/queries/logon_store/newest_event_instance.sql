SELECT DISTINCT ON (machine_name) machine_name, time_created, record_id, instance
FROM candidate_records
ORDER BY time_created DESC, record_id DESC
