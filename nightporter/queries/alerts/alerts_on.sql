-- One row per alert on some sessions. Now is the clock time of their run_time.
SELECT *
FROM worded__attributed__$input
WHERE personnel_id IS NULL
UNION ALL
SELECT s.*
FROM worded__attributed__$input s JOIN attendance_presence USING (personnel_id)
WHERE jalali_date BETWEEN start_jalali AND finish_jalali
    AND (
        least(start_time, finish_time) < in_time
        OR greatest(start_time, finish_time)
            > if(in_time = out_time, strftime(run_time, '%H:%M:%S'), out_time)
    )
