WITH RECURSIVE runs AS (
    SELECT
        instance, login, client, run_time, count(*) AS alerts,
        row_number() OVER (PARTITION BY instance, login, client ORDER BY run_time) AS number
    FROM alerts_on__live_sessions
    GROUP BY instance, login, client, run_time
),
decided AS (
    SELECT *, true AS is_due, 0::BIGINT AS held_back, run_time AS last_message, 0::BIGINT AS waiting
    FROM runs
    WHERE number = 1
    UNION ALL
    SELECT
        r.*,
        r.run_time >= last_message + INTERVAL 60 MINUTE AS due,
        if(due, waiting, 0),
        if(due, r.run_time, last_message),
        if(due, 0, waiting + r.alerts)
    FROM decided d JOIN runs r USING (instance, login, client)
    WHERE r.number = d.number + 1
)
SELECT instance, login, client, run_time, alerts, is_due::INTEGER AS is_sms, held_back
FROM decided
