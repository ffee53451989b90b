-- uses: timeline
SELECT transport_mode, row_id, trip_date, trip_no, split FROM timeline
