SELECT record_id, logon_time, login, instance, client, principal_id, is_sysadmin
FROM parse_login_events
LEFT JOIN principal_history
    ON upper(server_name) = instance
    AND upper(principal_name) = login
    AND principal_type NOT IN ('C', 'R', 'G')
    AND logon_time >= coalesce(valid_from, '-infinity')
    AND logon_time < coalesce(valid_to, 'infinity')
QUALIFY 1 = row_number() OVER (
    PARTITION BY record_id ORDER BY is_sysadmin DESC NULLS LAST, principal_id
)
