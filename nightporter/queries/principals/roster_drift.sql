WITH earlier AS (SELECT instance, login FROM non_admin_roster),
later AS (SELECT instance, login FROM roster_periods WHERE valid_to IS NULL),
drifted AS (
    SELECT *, 'left' AS drift FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, 'entered' FROM (FROM later EXCEPT FROM earlier)
)
SELECT instance, login, drift, coalesce(logins, 0) AS logins, last_login
FROM drifted LEFT JOIN account_activity USING (instance, login)
