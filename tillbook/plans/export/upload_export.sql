-- uses: export_and_deliver
SELECT device_id, export_date, 'sync' AS kind, export_date || ': ' || CASE outcome
    WHEN 'export_failed' THEN 'export FAILED (invalid settings)'
    WHEN 'upload_error' THEN 'rows=' || n_rows || ' upload=FAILED ([api] url is not configured)'
    WHEN 'ok' THEN 'rows=' || n_rows || ' upload=OK http=200'
    ELSE 'rows=' || n_rows || ' upload=FAILED http=401' END AS result
FROM export_and_deliver
