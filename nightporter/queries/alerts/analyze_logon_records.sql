SELECT *
FROM as_events__alerts_on__at_end_of_day__stored_sessions
