SELECT *
FROM alerts_on__at_end_of_day__logon_sessions
