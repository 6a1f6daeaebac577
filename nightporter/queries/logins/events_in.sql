-- Logins, failed logins and logouts, read line by line.
WITH fields AS (
    SELECT
        record_id,
        line_no,
        lower(split_part(line, ':', 1)) AS key,
        upper(substr(line, instr(line, ':') + 1)) AS value
    FROM lines_of__$input
    WHERE line_no > 1 AND instr(line, ':') BETWEEN 1 AND length(line) - 1
),
clients AS (
    SELECT record_id, max(line_no) AS client_line, arg_max(value, line_no) AS client
    FROM fields
    WHERE key = 'host_name'
    GROUP BY ALL
),
instances AS (
    SELECT record_id, client, max(line_no) AS instance_line, arg_max(value, line_no) AS instance
    FROM fields JOIN clients USING (record_id)
    WHERE key = 'server_instance_name' AND line_no < client_line
    GROUP BY ALL
),
first_series AS (
    SELECT *
    FROM fields
    WHERE key = 'server_principal_name'
    WINDOW message AS (PARTITION BY record_id ORDER BY line_no)
    QUALIFY line_no - min(line_no) OVER message = row_number() OVER message - 1
),
logins AS (
    SELECT record_id, max(line_no) AS login_line, arg_max(value, line_no) AS login
    FROM first_series
    GROUP BY ALL
),
connections AS (
    SELECT record_id, arg_max(value, line_no) AS connection_id
    FROM fields
    WHERE key = 'connection_id'
    GROUP BY ALL
)
SELECT
    action, record_id, date_trunc('second', time_created) AS logon_time, login, instance, client,
    connection_id, time_created, collected_at, machine_name
FROM actions_in__$input
JOIN instances USING (record_id)
JOIN logins USING (record_id)
LEFT JOIN connections USING (record_id)
WHERE login_line < instance_line
