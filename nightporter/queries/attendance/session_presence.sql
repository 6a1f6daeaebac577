SELECT
    batch_time, instance, login, client, start_ts, finish_ts, login_attempts,
    s.personnel_id, jalali_date, in_time, out_time
FROM sessions_known_admin s
LEFT JOIN attendance_presence p
    ON p.personnel_id = s.personnel_id AND jalali_date BETWEEN start_jalali AND finish_jalali
