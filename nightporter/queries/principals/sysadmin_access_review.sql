WITH sysadmins AS (
    SELECT upper(server_name) AS instance, upper(principal_name) AS login, true AS is_direct
    FROM server_principals
    WHERE is_sysadmin = 1 AND principal_type NOT IN ('C', 'R', 'G')
    UNION ALL
    SELECT instance, login, false
    FROM resolved_members
    JOIN server_principals ON upper(server_name) = instance AND upper(principal_name) = group_name
    WHERE is_sysadmin = 1 AND principal_type = 'G' AND NOT is_group
)
SELECT
    instance,
    login,
    is_direct,
    EXISTS (FROM known_admins k WHERE upper(k.login) = s.login) AS is_listed,
    canonical_name IS NOT NULL AS is_masked,
    coalesce(logins, 0) AS logins,
    last_login
FROM (SELECT instance, login, bool_or(is_direct) AS is_direct FROM sysadmins GROUP BY ALL) s
LEFT JOIN non_admin_roster USING (instance, login)
LEFT JOIN account_activity USING (instance, login)
