SELECT *
FROM events_in__watched_records
