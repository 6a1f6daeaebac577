SELECT *
FROM attributed__logon_sessions
