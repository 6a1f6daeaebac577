SELECT
    time_created::DATE AS log_date,
    machine_name,
    count(*) AS records,
    count(*) FILTER (record_id IN (SELECT record_id FROM scan_audit_events)) AS scanned,
    count(*) FILTER (record_id IN (SELECT record_id FROM wildcard_prefilter)) AS prefiltered,
    count(*) FILTER (record_id IN (SELECT record_id FROM parse_login_events)) AS parsed,
    count(*) FILTER (record_id IN (SELECT record_id FROM exclude_service_logins)) AS not_service,
    count(*) FILTER (record_id IN (SELECT record_id FROM candidate_admin_logins)) AS candidates
FROM audit_log
GROUP BY ALL
