WITH steps AS (
    SELECT
        server_name, principal_id, NULL::TIMESTAMP AS valid_from,
        struct_pack(principal_name, principal_type, is_sysadmin) AS state
    FROM server_principals
    UNION ALL
    SELECT
        server_name, principal_id, changed_at,
        if(change_kind = 'DROP', NULL, struct_pack(principal_name, principal_type, is_sysadmin))
    FROM principal_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY server_name, principal_id, changed_at ORDER BY change_id DESC
    )
),
turns AS (
    FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY server_name, principal_id ORDER BY valid_from NULLS FIRST
    )
)
SELECT
    server_name, principal_id, (count(state) OVER principal)::INTEGER AS version_no,
    state.principal_name, state.principal_type, state.is_sysadmin,
    valid_from, lead(valid_from) OVER principal AS valid_to
FROM turns
WINDOW principal AS (PARTITION BY server_name, principal_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
