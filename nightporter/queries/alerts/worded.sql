-- Sessions with the columns of the alert that they would raise.
SELECT
    *,
    instance AS event_source,
    'AdminLogins' AS module_name,
    start_ts AS event_timestamp,
    'WRN' AS severity,
    format(
        'Unexpected Login as sysadmin from {} client with {} login between {} and {} for {} times.',
        client, login, start_ts::TIME, finish_ts::TIME, login_attempts
    ) AS description,
    1 AS is_sms
FROM $input
