WITH marked AS (
    SELECT
        *,
        logon_time > lag(logon_time) OVER (PARTITION BY instance, login, client ORDER BY logon_time)
            + INTERVAL 300 SECOND AS opens
    FROM distinct_candidates
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY instance, login, client ORDER BY logon_time)
            AS number
    FROM marked
)
SELECT
    instance, login, client,
    min(logon_time) AS start_ts, max(logon_time) AS finish_ts, count(*) AS logins
FROM numbered
GROUP BY instance, login, client, number
