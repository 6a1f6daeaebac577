WITH parsed AS (
    SELECT DISTINCT logon_time::DATE::TIMESTAMP AS batch_time, instance, login, client, 1 AS found
    FROM parse_login_events
),
outcomes AS (
    SELECT
        instance,
        label,
        CASE
            WHEN verdict IS NOT NULL THEN verdict
            WHEN found IS NULL THEN 'not_parsed'
            WHEN login IN ('CORP\SVC_SQL', 'CORP\SVC_AGENT') THEN 'service'
            ELSE 'roster'
        END AS outcome
    FROM (
        FROM session_verdicts FULL JOIN session_labels USING (batch_time, instance, login, client)
    )
    LEFT JOIN parsed USING (batch_time, instance, login, client)
),
counted AS (
    SELECT
        grain, instance, outcome, count(*) AS sessions,
        count(*) FILTER (label = 1) AS threats, count(*) FILTER (label = 0) AS harmless
    FROM (
        SELECT 'instance' AS grain, * FROM outcomes
        UNION ALL
        SELECT 'total', * REPLACE ('ALL' AS instance) FROM outcomes
    )
    GROUP BY ALL
)
SELECT
    *,
    threats / nullif(threats + harmless, 0) AS threat_rate,
    threats / nullif(sum(threats) OVER (PARTITION BY grain, instance), 0) AS threat_share
FROM counted
