-- Each record once per action that it names ahead of the three keys.
SELECT *
FROM $input, unnest(['LGIS', 'LGIF', 'LGO']) AS actions (action)
WHERE upper(message) GLOB
    ('*ACTION_ID:' || action || '*SERVER_PRINCIPAL_NAME:*SERVER_INSTANCE_NAME:*HOST_NAME:*')
