SELECT DISTINCT upper(server_name) AS instance, upper(principal_name) AS group_name
FROM server_principals
WHERE is_sysadmin = 0 AND principal_type = 'G'
