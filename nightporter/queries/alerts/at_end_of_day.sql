SELECT *, finish_ts::DATE + TIME '23:59:59' AS run_time
FROM $input
