-- uses: file_records
SELECT * EXCLUDE (own) FROM file_records WHERE own
