SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS calendar_date,
       year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
       month(d)::INT AS calendar_month, monthname(d) AS month_name,
       strftime(d, '%U')::INT AS week_of_year, day(d)::INT AS day_of_month,
       (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend,
       (year(d) - (month(d) < 4)::INT)::INT AS fiscal_year,
       ['Q4', 'Q1', 'Q2', 'Q3'][quarter(d)] AS fiscal_quarter
FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
