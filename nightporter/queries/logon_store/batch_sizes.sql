SELECT
    batch_time, machine_name, count(*) AS records, count(DISTINCT instance) AS instances,
    newest_instance, count(*) FILTER (instance <> newest_instance) AS other_instance_records
FROM (
    SELECT
        *,
        first_value(instance) OVER (
            PARTITION BY batch_time, machine_name ORDER BY time_created DESC, record_id DESC
        ) AS newest_instance
    FROM batched_candidates
)
GROUP BY batch_time, machine_name, newest_instance
