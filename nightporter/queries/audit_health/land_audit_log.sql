SELECT
    time_created::DATE AS log_date,
    hour(time_created)::INT AS log_hour,
    count(*) AS records,
    count(DISTINCT record_id) AS distinct_records,
    count(DISTINCT collected_at::DATE) AS deliveries,
    min(time_created) AS first_created,
    max(time_created) AS last_created,
    coalesce(sum(length(message)), 0)::BIGINT AS message_length
FROM audit_log
GROUP BY ALL
