SELECT personnel_id, jalali_date, in_time, '23:59:59' AS out_time
FROM attendance_presence p
WHERE p.in_time = p.out_time
