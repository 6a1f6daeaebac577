SELECT *
FROM verdicts_on__logon_sessions
