-- Every day of two centuries, counted off from the one on which the year 1403 began.
WITH days AS (
    SELECT
        y AS jalali_year,
        printf('%04d/%02d/%02d', y, m, d) AS jalali_date,
        (row_number() OVER (ORDER BY y, m, d))::INTEGER AS number
    FROM range(1300, 1500) years (y), range(1, 13) months (m), range(1, 32) month_days (d)
    WHERE d <= CASE
        WHEN m <= 6 THEN 31
        WHEN m <= 11 OR y % 33 IN (1, 5, 9, 13, 17, 22, 26, 30) THEN 30
        ELSE 29
    END
)
SELECT
    DATE '2024-03-20' + (number - (SELECT number FROM days WHERE jalali_date = '1403/01/01'))
        AS gregorian_date,
    jalali_date,
    jalali_year
FROM days
