SELECT
    personnel_id, jalali_date, min(clock_time) AS in_time, max(clock_time) AS out_time,
    count(DISTINCT clock_time) AS punches, punches = 1 AS is_open,
    max(recorded_at) AS last_recorded_at
FROM clock_punches
GROUP BY personnel_id, jalali_date
