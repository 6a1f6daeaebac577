SELECT run_time - INTERVAL 5 MINUTE AS batch_time, candidate_records.*
FROM candidate_records JOIN covering_runs USING (logon_time)
