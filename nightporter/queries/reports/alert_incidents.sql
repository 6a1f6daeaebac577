WITH alerting_runs AS (
    SELECT
        instance, login, client, run_time, count(*) AS alerts,
        lag(run_time) OVER (PARTITION BY instance, login, client ORDER BY run_time)
            IS DISTINCT FROM run_time - INTERVAL 4 MINUTE AS opens
    FROM alerts_on__logon_sessions_sliding
    GROUP BY instance, login, client, run_time
),
in_series AS (
    SELECT
        *,
        max(run_time) FILTER (opens) OVER (PARTITION BY instance, login, client ORDER BY run_time)
            AS first_run
    FROM alerting_runs
),
series AS (
    SELECT
        instance, login, client, first_run,
        max(run_time) AS last_run, count(*) AS runs, sum(alerts)::BIGINT AS alerts
    FROM in_series
    GROUP BY ALL
)
SELECT
    series.*,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS logins
FROM series JOIN distinct_candidates USING (instance, login, client)
WHERE logon_time >= first_run - INTERVAL 5 MINUTE AND logon_time < last_run
GROUP BY ALL
