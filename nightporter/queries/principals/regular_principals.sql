SELECT DISTINCT upper(server_name) AS instance, upper(principal_name) AS login
FROM server_principals
WHERE is_sysadmin = 0 AND principal_type NOT IN ('C', 'R', 'G')
