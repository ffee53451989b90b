-- uses: csv_data_lines, csv_file_audit
SELECT dataset, file_id, line_no, fields, header
FROM csv_data_lines JOIN csv_file_audit USING (file_id)
WHERE is_chosen AND is_data AND is_good
