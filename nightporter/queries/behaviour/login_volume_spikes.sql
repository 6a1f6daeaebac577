WITH daily AS (
    SELECT login, logon_time::DATE AS login_date, count(*) AS logins
    FROM distinct_candidates
    GROUP BY ALL
),
compared AS (
    SELECT d.*, coalesce(sum(e.logins), 0)::BIGINT AS previous_logins
    FROM daily d
    LEFT JOIN daily e
        ON e.login = d.login AND e.login_date BETWEEN d.login_date - 7 AND d.login_date - 1
    GROUP BY ALL
)
SELECT *, 7 * logins / nullif(previous_logins, 0) AS ratio
FROM compared
WHERE logins >= 20
    AND 7 * logins >= 5 * previous_logins
    AND login_date >= (SELECT min(login_date) + 7 FROM daily)
