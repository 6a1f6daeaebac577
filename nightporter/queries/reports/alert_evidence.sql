WITH cases AS (SELECT * FROM session_verdicts WHERE verdict <> 'expected'),
own_logins AS (
    SELECT cases.*, record_id, time_created, machine_name, connection_id
    FROM cases JOIN candidate_records USING (instance, login, client)
    WHERE logon_time BETWEEN start_ts AND finish_ts
),
connected AS (
    SELECT
        record_id, time_created, machine_name, arg_max(upper(line[15:]), line_no) AS connection_id
    FROM watched_records JOIN lines_of__watched_records USING (record_id)
    WHERE line_no > 1 AND lower(line) GLOB 'connection_id:?*'
    GROUP BY ALL
),
links AS (
    SELECT batch_time, instance, login, client, verdict, record_id, time_created, 1 AS rank
    FROM own_logins
    UNION ALL
    SELECT batch_time, instance, login, client, verdict, record_id, time_created, 2
    FROM cases JOIN audit_events USING (instance, login, client)
    WHERE action = 'LGIF' AND logon_time BETWEEN start_ts - INTERVAL 10 MINUTE AND finish_ts
    UNION ALL
    SELECT batch_time, instance, login, client, verdict, c.record_id, c.time_created, 3
    FROM own_logins l JOIN connected c USING (machine_name, connection_id)
    WHERE c.time_created >= l.time_created
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY batch_time, instance, login, client ORDER BY time_created, record_id
    )::INT AS place
FROM (
    SELECT * EXCLUDE (rank), ['login', 'failure', 'connection'][min(rank)] AS link
    FROM links
    GROUP BY ALL
)
