-- The typed records of the good uploads.
-- uses: received_records
SELECT * EXCLUDE (is_upload) FROM received_records WHERE is_upload AND record_no > 0
