SELECT DISTINCT c.*, personnel_id
FROM distinct_candidates c JOIN allow_list_entries e USING (login)
WHERE regexp_full_match(client, regex)
    AND personnel_id IS NOT NULL
    AND NOT EXISTS (
        FROM attendance_validation p
        WHERE p.personnel_id = e.personnel_id
            AND punch_ts BETWEEN logon_time - INTERVAL 12 HOUR AND logon_time
    )
