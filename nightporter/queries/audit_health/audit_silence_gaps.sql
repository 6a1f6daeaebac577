SELECT
    machine_name,
    lag(gap_end) OVER (PARTITION BY machine_name ORDER BY gap_end) AS gap_start,
    gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (
    SELECT DISTINCT machine_name, date_trunc('second', time_created) AS gap_end
    FROM watched_records
)
QUALIFY gap_seconds > 3600
