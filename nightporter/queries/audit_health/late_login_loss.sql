WITH sightings AS (
    SELECT
        record_id, instance, lookback_minutes,
        count(DISTINCT run_time) FILTER (
            logon_time >= run_time - to_minutes(lookback_minutes) AND collected_at <= run_time
        ) AS runs
    FROM (
        SELECT *, time_bucket(INTERVAL 4 MINUTE, logon_time) + to_minutes(4 * step) AS run_time
        FROM candidate_records, range(1, 10) steps (step)
    ), unnest([5, 10, 30]) AS lookbacks (lookback_minutes)
    GROUP BY ALL
)
SELECT
    instance, lookback_minutes, count(*) AS logins, count(*) FILTER (runs = 0) AS missed,
    count(*) FILTER (runs = 1) AS seen_once, count(*) FILTER (runs > 1) AS seen_again
FROM sightings
GROUP BY ALL
