-- uses: trailing_days, classed_runs, day_gross
WITH tried AS (
    SELECT device_id, export_date, count(*) AS n, bool_or(is_ok) AS delivered
    FROM classed_runs WHERE ts < TIMESTAMP '2024-02-01' GROUP BY ALL
)
SELECT w.device_id, w.export_date, coalesce(n, 0) AS failed_attempts, coalesce(n_lines, 0) AS n_rows,
       coalesce(gross, 0) AS gross, 200 AS http_status
FROM trailing_days w
LEFT JOIN tried USING (device_id, export_date)
LEFT JOIN day_gross d ON d.device_id = w.device_id AND d.sale_date = w.export_date
WHERE delivered IS NOT TRUE
