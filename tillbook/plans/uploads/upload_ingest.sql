-- uses: upload_records
SELECT * EXCLUDE (export_date, received_at) FROM upload_records
