SELECT
    personnel_id,
    jalali_date,
    strftime(TIMESTAMP '2000-01-01' + to_minutes(minute_of_day), '%H:%M:%S') AS clock_time,
    recorded_at
FROM attendance
WHERE personnel_id IS NOT NULL AND jalali_date IS NOT NULL AND minute_of_day IS NOT NULL
