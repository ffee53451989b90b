-- uses: calendar_days
SELECT calendar_days.*, (month_day IS NOT NULL)::INT AS is_holiday, holiday_name
FROM calendar_days LEFT JOIN holidays ON month_day = strftime(full_date, '%m-%d')
