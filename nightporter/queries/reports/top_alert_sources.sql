SELECT
    instance,
    (row_number() OVER (PARTITION BY instance ORDER BY count(*) DESC, login, client))::INTEGER
        AS place,
    login,
    client,
    count(*) AS alerts,
    count(DISTINCT event_timestamp::DATE) AS alert_days,
    count(*) / sum(count(*)) OVER (PARTITION BY instance) AS alert_share
FROM alerts_on__logon_sessions_sliding
GROUP BY instance, login, client
QUALIFY place <= 5
