SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day::DATE AS full_date,
    year(day)::INT AS year,
    quarter(day)::INT AS quarter,
    month(day)::INT AS month_num,
    monthname(day) AS month_name,
    week(day)::INT AS week_of_year,
    day(day)::INT AS day_of_month,
    (isodow(day) - 1)::INT AS day_of_week,
    dayname(day) AS day_name,
    (isodow(day) >= 6)::INT AS is_weekend
FROM generate_series(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days (day)
