-- uses: classed_runs, uncancelled_lines, till_settings
WITH delivered AS (
    SELECT device_id, export_date, max(ts) AS delivered_at, arg_max(n_rows, place) AS delivered_rows
    FROM classed_runs WHERE is_ok AND export_date BETWEEN '2024-01-01' AND '2024-03-31' GROUP BY ALL
), held AS (
    SELECT device_id, count(*) AS n,
           CASE date_column WHEN 'date_update' THEN date_update
                            ELSE date_creation END::DATE AS export_date
    FROM uncancelled_lines LEFT JOIN till_settings USING (device_id) GROUP BY ALL
)
SELECT delivered.*, coalesce(n, 0) AS current_rows, current_rows - delivered_rows AS difference
FROM delivered LEFT JOIN held USING (device_id, export_date) WHERE difference <> 0
