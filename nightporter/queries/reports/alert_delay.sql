WITH in_runs AS (SELECT * FROM candidate_records JOIN covering_runs USING (logon_time)),
suspicious AS (
    SELECT DISTINCT instance, record_id
    FROM in_runs
    JOIN alerts_on__logon_sessions_sliding USING (run_time, instance, login, client)
),
reported AS (
    SELECT record_id, min(date_diff('second', logon_time, run_time)) AS delay
    FROM in_runs JOIN alerts_on__live_sessions USING (run_time, instance, login, client)
    WHERE collected_at <= run_time
    GROUP BY ALL
)
SELECT
    instance,
    count(*) AS logins,
    count(*) - count(delay) AS missed,
    avg(delay) AS mean_seconds,
    list_sort(list(delay))[(50 * count(delay) + 99) // 100] AS p50_seconds,
    list_sort(list(delay))[(95 * count(delay) + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM suspicious LEFT JOIN reported USING (record_id)
GROUP BY ALL
