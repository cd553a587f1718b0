-- uses: till_settings
SELECT device_id, vat_rate, date_column, schedule,
       CASE WHEN NOT bad_heartbeat THEN heartbeat_seconds END AS heartbeat_seconds,
       concat_ws(',', CASE WHEN NOT has_address THEN 'api_url' END,
                      CASE WHEN date_column IS NULL THEN 'date_col' END,
                      CASE WHEN bad_heartbeat THEN 'heartbeat' END,
                      CASE WHEN bad_heartbeat OR due_minute >= 1440 THEN 'never_fires' END,
                      CASE WHEN bad_schedule THEN 'schedule_time' END,
                      CASE WHEN vat_rate IS NULL THEN 'tva' END) AS problems
FROM till_settings
