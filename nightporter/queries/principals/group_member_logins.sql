SELECT DISTINCT instance, group_name, login
FROM resolved_members JOIN non_admin_groups USING (instance, group_name)
WHERE NOT is_privileged
