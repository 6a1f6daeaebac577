WITH threats AS (SELECT login, client FROM session_reviews WHERE is_threat = 1),
trusted AS (
    SELECT
        login, client, count(*) AS sessions, count(*) FILTER (label = 0) AS harmless_sessions,
        max(finish_ts) AS last_seen,
        regexp_replace(client, '([%_\[])', '[\1]', 'g') AS exact,
        if(client[-1] BETWEEN '0' AND '9', client[:-2], NULL) AS stem
    FROM unexplained_sessions
    LEFT JOIN session_labels USING (batch_time, instance, login, client)
    ANTI JOIN threats USING (login, client)
    GROUP BY login, client
    HAVING count(DISTINCT batch_time) FILTER (label = 0) >= 2
),
proposed AS (
    SELECT
        *,
        CASE
            WHEN (SELECT count(*) FROM trusted o WHERE o.login = t.login AND o.stem = t.stem) > 1
                AND NOT EXISTS (
                    FROM threats o
                    WHERE o.login = t.login
                        AND o.client[:-2] = t.stem AND o.client[-1] BETWEEN '0' AND '9'
                )
                THEN exact[:-2] || '[0-9]'
            ELSE exact
        END AS client_pattern
    FROM trusted t
),
people AS (
    SELECT login, min(personnel_id) AS personnel_id
    FROM allow_list_entries e
    GROUP BY ALL
    HAVING count(DISTINCT e.personnel_id) = 1
),
proposals AS (
    SELECT
        login,
        coalesce(
            min(p.personnel_id),
            if(max(owners) = 1 AND min(owners) = 1 AND count(DISTINCT o.personnel_id) = 1,
                min(o.personnel_id), NULL)
        ) AS person,
        client_pattern, count(*) AS clients, sum(t.sessions)::BIGINT AS sessions,
        sum(harmless_sessions)::BIGINT AS harmless_sessions, max(last_seen) AS last_seen,
        min(client) AS first_client, min(if(client_pattern <> exact, stem, NULL)) AS series
    FROM proposed t JOIN client_owners o USING (client) LEFT JOIN people p USING (login)
    GROUP BY login, client_pattern
),
matched AS (
    SELECT DISTINCT login, client, true AS is_matched
    FROM logon_sessions JOIN allow_list_entries USING (login)
    WHERE regexp_full_match(client, regex)
),
-- A session that no entry matched loses its alert, and the new entry may raise another.
effects AS (
    SELECT
        login, client_pattern,
        count(*) FILTER (is_matched IS NULL) - count(*) FILTER (
            person IS NULL OR start_ts::TIME < in_time::TIME
            OR (in_time <> out_time AND finish_ts::TIME > out_time::TIME)
        ) AS alerts_spared
    FROM logon_sessions
    JOIN proposals USING (login)
    LEFT JOIN matched USING (login, client)
    JOIN jalali_days d ON gregorian_date = start_ts::DATE
    LEFT JOIN attendance_presence a ON a.personnel_id = person AND a.jalali_date = d.jalali_date
    WHERE client = first_client OR (client[:-2] = series AND client[-1] BETWEEN '0' AND '9')
    GROUP BY ALL
)
SELECT
    login, person AS personnel_id, client_pattern, person IS NULL AS needs_person,
    clients, sessions, harmless_sessions, last_seen, alerts_spared
FROM proposals JOIN effects USING (login, client_pattern)
WHERE person IS NULL OR alerts_spared > 0
