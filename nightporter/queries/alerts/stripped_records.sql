SELECT DISTINCT * REPLACE (replace(message, chr(13), '') AS message)
FROM watched_records
