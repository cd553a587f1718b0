-- How delivering each day of 2024-01-02 to 2024-02-01 ends if the receiver only wants a key.
-- uses: export_rows, till_settings
WITH work AS (
    SELECT *, unnest(generate_series(DATE '2024-01-02', DATE '2024-02-01', INTERVAL 1 DAY))::DATE
              AS export_date
    FROM till_settings
), counts AS (
    SELECT device_id, export_date, count(*) AS n FROM export_rows WHERE own GROUP BY ALL
)
SELECT device_id, export_date,
       CASE WHEN vat_rate IS NOT NULL AND date_column IS NOT NULL THEN coalesce(n, 0) END AS n_rows,
       CASE WHEN n_rows IS NULL OR NOT has_address THEN NULL
            WHEN has_key THEN 200 ELSE 401 END AS http_status,
       CASE WHEN n_rows IS NULL THEN 'export_failed' WHEN NOT has_address THEN 'upload_error'
            WHEN has_key THEN 'ok' ELSE 'rejected' END AS outcome
FROM work LEFT JOIN counts USING (device_id, export_date)
