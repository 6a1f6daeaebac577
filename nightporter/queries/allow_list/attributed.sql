-- Sessions with their local times, once per matching allow-list entry.
SELECT
    s.*,
    strftime(start_ts, '%H:%M:%S') AS start_time,
    strftime(finish_ts, '%H:%M:%S') AS finish_time,
    (SELECT jalali_date FROM jalali_days WHERE gregorian_date = start_ts::DATE) AS start_jalali,
    (SELECT jalali_date FROM jalali_days WHERE gregorian_date = finish_ts::DATE) AS finish_jalali,
    personnel_id
FROM $input s
LEFT JOIN (
    SELECT login, client, personnel_id
    FROM (SELECT DISTINCT login, client FROM $input) JOIN allow_list_entries USING (login)
    WHERE regexp_full_match(client, regex)
) USING (login, client)
