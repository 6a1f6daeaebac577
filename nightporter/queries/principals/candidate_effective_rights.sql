WITH catalog AS (
    SELECT
        upper(server_name) AS instance, upper(principal_name) AS name, principal_type, is_sysadmin
    FROM server_principals
),
grants AS (
    SELECT instance, name AS login, name, 0 AS steps, is_sysadmin
    FROM catalog
    WHERE principal_type NOT IN ('C', 'R', 'G')
    UNION ALL
    SELECT c.instance, member_name, name, depth, is_sysadmin
    FROM catalog c JOIN nested_group_members n ON n.instance = c.instance AND group_name = name
    WHERE principal_type = 'G'
)
SELECT
    instance,
    login,
    logins,
    CASE
        WHEN count(name) = 0 THEN 'uncatalogued'
        WHEN bool_or(is_sysadmin = 1) THEN 'sysadmin'
        WHEN count(*) FILTER (is_sysadmin = 0) = count(*) THEN 'non_admin'
        ELSE 'unknown'
    END AS rights,
    first(name ORDER BY steps, name) FILTER (is_sysadmin = 1) AS granted_by,
    min(steps) FILTER (is_sysadmin = 1) AS depth
FROM (SELECT instance, login, count(*) AS logins FROM distinct_candidates GROUP BY ALL)
LEFT JOIN grants USING (instance, login)
GROUP BY ALL
