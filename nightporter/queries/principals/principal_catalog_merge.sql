SELECT server_name, principal_id, principal_name, principal_type, is_sysadmin
FROM server_principals ANTI JOIN principal_changes USING (server_name, principal_id)
UNION ALL
SELECT server_name, principal_id, principal_name, principal_type, is_sysadmin
FROM principal_changes
QUALIFY change_kind <> 'DROP' AND 1 = row_number() OVER (
    PARTITION BY server_name, principal_id ORDER BY changed_at DESC, change_id DESC
)
