SELECT
    record_id, logon_time, login, instance, client, machine_name, field,
    list_sort(list(DISTINCT upper(substr(line, length(key) + 1)))) AS claims
FROM audit_events
JOIN lines_of__watched_records USING (record_id)
JOIN (
    VALUES
        ('login', 'server_principal_name:'),
        ('instance', 'server_instance_name:'),
        ('client', 'host_name:')
) keys (field, key) ON key = lower(split_part(line, ':', 1)) || ':'
WHERE action = 'LGIS' AND line_no > 1 AND length(line) > length(key)
GROUP BY ALL
HAVING length(claims) > 1
