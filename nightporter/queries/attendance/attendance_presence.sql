SELECT personnel_id, jalali_date, min(clock_time) AS in_time, max(clock_time) AS out_time
FROM clock_punches
GROUP BY ALL
