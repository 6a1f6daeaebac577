WITH attributed_days AS (
    SELECT personnel_id, jalali_date[:7] AS jalali_month, gregorian_date, verdict
    FROM session_verdicts JOIN jalali_days ON gregorian_date = batch_time::DATE
    WHERE personnel_id IS NOT NULL
),
flagged AS (
    SELECT DISTINCT personnel_id, jalali_month, gregorian_date
    FROM attributed_days
    WHERE verdict IN ('off_hours', 'absent')
),
numbered AS (
    SELECT
        *, rank() OVER (PARTITION BY personnel_id, jalali_month ORDER BY gregorian_date) AS number
    FROM flagged
),
streaks AS (
    SELECT
        personnel_id, jalali_month,
        max(b.number) AS flagged_days, max(b.number - a.number + 1) AS longest_streak
    FROM numbered a JOIN numbered b USING (personnel_id, jalali_month)
    WHERE b.gregorian_date - a.gregorian_date = b.number - a.number
    GROUP BY ALL
)
SELECT
    personnel_id,
    jalali_month,
    count(*) AS sessions,
    count(*) FILTER (verdict = 'off_hours') AS off_hours_sessions,
    count(*) FILTER (verdict = 'absent') AS absent_sessions,
    coalesce(max(flagged_days), 0) AS flagged_days,
    coalesce(max(longest_streak), 0) AS longest_streak
FROM attributed_days LEFT JOIN streaks USING (personnel_id, jalali_month)
GROUP BY ALL
