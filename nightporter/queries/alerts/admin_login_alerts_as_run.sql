WITH suspects AS (
    SELECT s.*
    FROM worded__attributed__punctual_sessions s
    ANTI JOIN roster_periods r
        ON r.instance = s.instance AND r.login = s.login
        AND run_time >= coalesce(valid_from, '-infinity')
        AND run_time < coalesce(valid_to, 'infinity')
),
known_presence AS (
    SELECT
        personnel_id, run_time, jalali_date, min(clock_time) AS in_time,
        if(min(clock_time) = max(clock_time), strftime(run_time, '%H:%M:%S'), max(clock_time))
            AS out_time
    FROM (SELECT DISTINCT personnel_id, run_time FROM suspects)
    JOIN clock_punches USING (personnel_id)
    WHERE coalesce(recorded_at <= run_time, true)
    GROUP BY personnel_id, run_time, jalali_date
),
raised AS (
    FROM suspects WHERE personnel_id IS NULL
    UNION ALL
    SELECT suspects.*
    FROM suspects JOIN known_presence USING (personnel_id, run_time)
    WHERE jalali_date BETWEEN start_jalali AND finish_jalali
        AND (
            start_time NOT BETWEEN in_time AND out_time
            OR finish_time NOT BETWEEN in_time AND out_time
        )
)
SELECT run_time, event_source, module_name, event_timestamp, severity, description, is_sms
FROM raised
