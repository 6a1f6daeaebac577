SELECT
    grain,
    if(grain = 'total', 'ALL', start_jalali[:7]) AS jalali_month,
    if(grain IN ('total', 'month'), 'ALL', start_jalali) AS jalali_date,
    if(grain = 'instance', event_source, 'ALL') AS instance,
    count(*) AS alerts,
    count(*) - count(personnel_id) AS unknown_alerts,
    count(personnel_id) AS off_hours_alerts,
    count(DISTINCT login) AS logins,
    count(DISTINCT client) AS clients
FROM daily_alerts, unnest(['instance', 'day', 'month', 'total']) AS grains (grain)
GROUP BY 1, 2, 3, 4
