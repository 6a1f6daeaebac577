WITH sources AS (
    SELECT upper(machine_name) AS machine_name, upper(provider_name) AS provider_name,
        record_id, time_created
    FROM audit_log
    WHERE log_name = 'Application' AND windows_event_id = 33205 AND provider_name ILIKE 'MSSQL%'
    UNION ALL
    SELECT
        upper(machine_name),
        upper(if(upper(instance_name) = 'MSSQLSERVER', '', 'MSSQL$') || instance_name),
        NULL,
        NULL
    FROM server_instances
)
SELECT
    machine_name,
    provider_name,
    CASE
        WHEN count(record_id) = count(*) THEN 'unregistered'
        WHEN count(record_id) = 0 THEN 'silent'
        WHEN provider_name <> 'MSSQL$NODE' THEN 'unwatched'
        ELSE 'watched'
    END AS status,
    count(DISTINCT record_id) AS records,
    max(time_created) AS last_seen
FROM sources
GROUP BY machine_name, provider_name
