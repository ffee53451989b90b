-- uses: bus_calendar_rollup
SELECT grain, period_label, month_name, day_name, total_trips AS trips, total_passengers
FROM bus_calendar_rollup
WHERE (grain IN ('year', 'month') AND period_label LIKE '2024%') OR (grain = 'day' AND period_label LIKE '2024-11-%')
