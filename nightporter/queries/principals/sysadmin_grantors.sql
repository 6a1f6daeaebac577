WITH grants AS (
    SELECT server_name, principal_id, valid_from AS granted_at, upper(principal_name) AS grantee
    FROM principal_history
    WHERE is_sysadmin = 1
    QUALIFY valid_from IS DISTINCT FROM lag(valid_to) OVER (
        PARTITION BY server_name, principal_id ORDER BY version_no
    )
),
suspects AS (
    SELECT l.*
    FROM personal_logins l
    ANTI JOIN roster_periods r
        ON r.instance = l.instance AND r.login = l.login
        AND time_created >= coalesce(valid_from, '-infinity')
        AND time_created < coalesce(valid_to, 'infinity')
),
deciding AS (
    SELECT server_name, principal_id, changed_at AS granted_at, max(change_id) AS change_id
    FROM principal_changes
    GROUP BY ALL
)
SELECT DISTINCT ON (server_name, principal_id, granted_at)
    grants.*, logon_time, record_id, login, client,
    date_sub('second', time_created, granted_at) AS gap_seconds,
    login IS NOT DISTINCT FROM grantee AS is_own,
    upper(changed_by) AS traced_to
FROM grants
JOIN deciding USING (server_name, principal_id, granted_at)
LEFT JOIN change_authors USING (change_id)
LEFT JOIN suspects ON instance = upper(server_name) AND time_created <= granted_at
ORDER BY time_created DESC, record_id DESC
