-- When each account was cleared, once for every period of a principal that cleared it.
SELECT upper(server_name) AS instance, upper(principal_name) AS login, valid_from, valid_to
FROM principal_history
WHERE is_sysadmin = 0 AND principal_type NOT IN ('C', 'R', 'G')
UNION
SELECT instance, login, valid_from, valid_to
FROM resolved_members
JOIN principal_history ON upper(server_name) = instance AND upper(principal_name) = group_name
WHERE is_sysadmin = 0 AND principal_type = 'G' AND NOT is_privileged
