SELECT *
FROM logon_records
QUALIFY batch_time = max(batch_time) OVER (PARTITION BY instance)
