-- uses: decode_requests, day_gross
WITH asked AS (
    SELECT device_id, request_id, ts,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM decode_requests WHERE device_id IN (SELECT device_id FROM pos_devices)
)
SELECT device_id, sale_date AS export_date, count(*) AS n_requests, max(ts) AS last_request_ts,
       coalesce(n_lines, 0) AS n_rows, coalesce(gross, 0) AS gross
FROM asked LEFT JOIN day_gross USING (device_id, sale_date) GROUP BY ALL
