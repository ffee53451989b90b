SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM rail_schedules GROUP BY ALL
