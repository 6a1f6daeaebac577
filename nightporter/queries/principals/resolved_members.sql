SELECT DISTINCT
    upper(server_name) AS instance,
    upper(permission_path) AS group_name,
    upper(account_name) AS login,
    rtrim(privilege, ' ') IS NOT DISTINCT FROM 'admin' AS is_privileged,
    rtrim(account_type, ' ') IS NOT DISTINCT FROM 'group' AS is_group
FROM group_members
WHERE account_name IS NOT NULL
