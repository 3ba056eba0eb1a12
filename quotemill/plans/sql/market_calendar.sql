-- The days of three centuries, with their holidays.
WITH days AS (
    SELECT unnest(generate_series(DATE '1900-01-01', DATE '2199-12-31', INTERVAL 1 DAY))::DATE AS date
), named AS (
    SELECT date, strftime(date, '%m-%d') AS month_day,
           CASE WHEN month_day = '01-01' THEN 'New Year''s Day'
                WHEN isodow(date) = 1 AND month_day BETWEEN '01-15' AND '01-21' THEN 'MLK Day'
                WHEN isodow(date) = 1 AND month_day BETWEEN '02-15' AND '02-21' THEN 'Presidents Day'
                WHEN isodow(date) = 1 AND month_day BETWEEN '05-25' AND '05-31' THEN 'Memorial Day'
                WHEN month_day = '07-04' THEN 'Independence Day'
                WHEN isodow(date) = 1 AND month_day BETWEEN '09-01' AND '09-07' THEN 'Labor Day'
                WHEN isodow(date) = 4 AND month_day BETWEEN '11-24' AND '11-30' THEN 'Thanksgiving'
                WHEN month_day = '12-25' THEN 'Christmas Day' END AS holiday_name,
           isodow(date) <= 5 AND holiday_name IS NULL AS is_trading_day
    FROM days
)
SELECT date, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month,
       day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS day_of_week,
       is_trading_day, holiday_name IS NOT NULL AS is_holiday, holiday_name
FROM named
