SELECT
    *,
    lag(record_id) OVER by_login AS previous_record_id,
    lag(client) OVER by_login AS previous_client,
    date_diff('second', lag(logon_time) OVER by_login, logon_time) AS gap_seconds
FROM distinct_candidates
WINDOW by_login AS (PARTITION BY login ORDER BY logon_time, record_id)
QUALIFY previous_client <> client AND gap_seconds <= 60
