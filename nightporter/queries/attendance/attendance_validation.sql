SELECT
    punches.*,
    CASE
        WHEN personnel_id IS NULL THEN 'no_person'
        WHEN gregorian_date IS NULL THEN 'bad_date'
        WHEN minute_of_day IS NULL THEN 'no_minute'
        WHEN minute_of_day NOT BETWEEN 0 AND 1439 THEN 'wrapped'
        ELSE 'ok'
    END AS status,
    if(status IN ('ok', 'wrapped'), gregorian_date + to_minutes(minute_of_day), NULL) AS punch_ts
FROM (
    SELECT personnel_id, jalali_date, minute_of_day, count(*) AS copies FROM attendance GROUP BY ALL
) punches
LEFT JOIN jalali_days USING (jalali_date)
