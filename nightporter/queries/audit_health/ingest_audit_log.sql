SELECT
    record_id,
    time_created::DATE AS log_date,
    CASE
        WHEN record_id NOT IN (SELECT record_id FROM watched_records) THEN 'other_source'
        WHEN coalesce(message, '') = '' THEN 'no_message'
        WHEN NOT contains(lower(message), 'action_id:lgis') THEN 'other_action'
        WHEN login IS NULL THEN 'malformed'
        ELSE 'login'
    END AS outcome,
    copies, login, instance, client
FROM (SELECT *, count(*) AS copies FROM audit_log GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT * FROM parse_login_events) USING (record_id)
