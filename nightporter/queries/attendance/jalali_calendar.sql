SELECT gregorian_date, jalali_date, count(record_id) AS records
FROM jalali_days LEFT JOIN audit_log ON time_created::DATE = gregorian_date
GROUP BY gregorian_date, jalali_date, jalali_year
QUALIFY sum(records) OVER (PARTITION BY jalali_year) > 0
