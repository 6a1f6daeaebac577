WITH series AS (
    SELECT
        login,
        count(*) FILTER (is_history) AS history_logins,
        start_hour::INTEGER AS start_hour,
        span_hours::INTEGER AS span_hours,
        count(*) FILTER (NOT is_history) AS later_logins,
        count(*) FILTER (NOT is_history AND NOT is_inside) AS later_outside,
        count(*) FILTER (is_history AND is_inside) AS held
    FROM (
        SELECT
            *,
            logon_time < '2025-03-22' AS is_history,
            (hour(logon_time) + 24 - start_hour) % 24 < span_hours AS is_inside
        FROM distinct_candidates, range(24) starts (start_hour), range(1, 25) spans (span_hours)
    )
    GROUP BY ALL
)
SELECT DISTINCT ON (login) * EXCLUDE (held)
FROM series
WHERE history_logins >= 20 AND held * 10 >= history_logins * 9
ORDER BY span_hours, held DESC, start_hour
