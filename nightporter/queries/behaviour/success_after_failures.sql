SELECT
    s.*,
    count(DISTINCT f.record_id) AS failures,
    count(DISTINCT f.record_id) FILTER (f.client = s.client) AS same_client_failures,
    min(f.logon_time) AS first_failure
FROM distinct_candidates s JOIN audit_events f USING (instance, login)
WHERE action = 'LGIF' AND f.logon_time BETWEEN s.logon_time - INTERVAL 10 MINUTE AND s.logon_time
GROUP BY ALL
HAVING failures >= 5
