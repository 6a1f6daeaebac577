-- One verdict for each of some sessions, none of which may cross midnight.
SELECT
    s.* EXCLUDE (start_time, finish_time, start_jalali, finish_jalali, personnel_id),
    min(s.personnel_id) AS personnel_id,
    CASE
        WHEN count(listed) = 0 THEN 'unknown_login'
        WHEN count(s.personnel_id) = 0 THEN 'unknown_client'
        WHEN count(in_time) = 0 THEN 'absent'
        WHEN bool_or(start_time >= in_time AND (in_time = out_time OR finish_time <= out_time))
            THEN 'expected'
        ELSE 'off_hours'
    END AS verdict
FROM attributed__$input s
LEFT JOIN attendance_presence p ON p.personnel_id = s.personnel_id AND jalali_date = start_jalali
LEFT JOIN (SELECT DISTINCT upper(login) AS listed FROM known_admins) ON listed = login
GROUP BY ALL
